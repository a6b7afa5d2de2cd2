"""DuckDB reference queries for the inventory jobs."""

from slopewise.plans.steps_sql import CLEAN_FACTORS, NUMERIC_NAMES, finite

FACTOR_TABLE = f"SELECT site_id, {CLEAN_FACTORS}, label FROM sites"

SITE_PREVIEW = f"""
SELECT site_id, {CLEAN_FACTORS}, label,
       (lithology IS NOT DISTINCT FROM 'Granite')::INT AS lithology_granite,
       (lithology IS NOT DISTINCT FROM 'Limestone')::INT AS lithology_limestone,
       (lithology IS NOT DISTINCT FROM 'Mudstone')::INT AS lithology_mudstone
FROM sites ORDER BY site_id LIMIT 5
"""

CLASS_COUNTS = """
WITH counts AS (
    SELECT count(*) FILTER (label = 0) AS safe, count(*) FILTER (label = 1) AS landslide,
           count(*) AS total
    FROM sites
), classes AS (
    SELECT 'safe' AS class_name, safe AS n_before, least(safe, landslide) AS n_after FROM counts
    UNION ALL SELECT 'landslide', landslide, least(safe, landslide) FROM counts
    UNION ALL SELECT 'unlabelled', total - safe - landslide, 0 FROM counts
)
SELECT class_name, n_before, n_before / (SELECT nullif(total, 0) FROM counts) AS share, n_after
FROM classes
"""

LANDSLIDE_SITE_EXTRACT = f"""
SELECT * EXCLUDE (lithology)
FROM (SELECT site_id, area_id, {CLEAN_FACTORS} FROM sites WHERE label = 1)
"""

UNION_SITE_SAMPLES = f"""
SELECT 'sites' AS origin, site_id, {CLEAN_FACTORS}, {finite("relief")} AS relief, label FROM sites
UNION ALL
SELECT 'site_revisions', site_id, {CLEAN_FACTORS}, NULL, label FROM site_revisions
"""

SITE_REVISION_MERGE = f"""
WITH newest AS (
    SELECT * FROM (SELECT * FROM sites UNION ALL BY NAME SELECT * FROM site_revisions)
    QUALIFY row_number() OVER (
        PARTITION BY site_id ORDER BY surveyed_at DESC NULLS LAST, revision_id DESC NULLS LAST
    ) = 1
)
SELECT site_id, revision_id,
       CASE WHEN revision_id IS NULL THEN 'kept'
            WHEN site_id IN (SELECT site_id FROM sites) THEN 'updated'
            ELSE 'inserted' END AS outcome,
       area_id, surveyed_at, {CLEAN_FACTORS}, label
FROM newest WHERE withdrawn IS NOT TRUE
"""

_FIELDS = ["site_id", *NUMERIC_NAMES[:2], "lithology", *NUMERIC_NAMES[2:], "label"]
_TYPES = {"site_id": "BIGINT", "lithology": "VARCHAR", "label": "INT"}
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FIELD_TEXTS = ", ".join(
    f"nullif(trim(fields[list_position(names, '{name}')], ' '), '') AS {name}"
    for name in _FIELDS
)
_VALID_NUMBERS = " AND ".join(
    f"({name} IS NULL OR regexp_full_match({name}, '{_NUMBER_PATTERN}')"
    f" AND isfinite(try_cast({name} AS DOUBLE)))"
    for name in NUMERIC_NAMES
)
_TYPED_FIELDS = ", ".join(
    f"CASE WHEN status = 'ok' THEN try_cast({name} AS {_TYPES.get(name, 'DOUBLE')}) END AS {name}"
    for name in _FIELDS
)

SITE_FILE_INGEST = f"""
WITH headers AS (
    SELECT file_id, [
        trim(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
        FOR name IN string_split(line_text, ',')
    ] AS names
    FROM site_lines WHERE line_no = 1
), texts AS (
    SELECT file_id, line_no, names, string_split(line_text, ',') AS fields, {_FIELD_TEXTS}
    FROM site_lines LEFT JOIN headers USING (file_id) WHERE line_no <> 1
), judged AS (
    SELECT *, CASE
        WHEN list_has_all(
            names, ['site_id', 'slope', 'rainfall', 'lithology', 'fault_distance', 'label']
        ) IS NOT TRUE THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_width'
        WHEN regexp_full_match(site_id, '[0-9]{{1,18}}') AND label IN ('0', '1')
             AND {_VALID_NUMBERS} THEN 'ok'
        ELSE 'bad_value' END AS status
    FROM texts
)
SELECT file_id, line_no, status, {_TYPED_FIELDS} FROM judged
"""
