"""Detect benchmark contamination in documents using word-level approximate matching.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, every match
contains an unchanged piece, so one Aho-Corasick scan for all pieces finds every candidate, which is
then verified with Myers' bit-parallel edit distance (1999). The same hits also locate passages
(runs of consecutive pieces), so quoting a long item's question without its answer counts as
contamination too. The benchmark is broadcast in size-bounded blocks to avoid shuffling documents.

Words are runs of letters and digits, compared case-insensitively, so punctuation and line breaks
are ignored. Null and empty texts never match. Benchmark items are deduplicated, while duplicate
documents are each reported. Null ids are reported as null.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, lit, xxhash64

from slopewise.llm.rows import iter_decoded_texts, row_key, exclude_keys
from slopewise.runtime import broadcast_with_class, stash_scope, checkpoint_to_parquet

_WORD = re.compile(r"[^\W_]+")
_MATCH_FIELDS = (
    "item_id",
    "item_words",
    "distance",
    "start",
    "end",
    "item_start",
    "item_end",
)

# Maps a piece index to the item start positions implied by its hits, as word offsets in the text.
Hits = dict[int, set[int]]
# (edit distance, text start, text end, item start, item end), with positions as word offsets.
Match = tuple[int, int, int, int, int]


@dataclass(frozen=True)
class EditMatching:
    """Settings for approximate matching of benchmark items.

    One word per `words_per_error` may be inserted, deleted or replaced. Items shorter than
    `min_words` are ignored because they could match any text by chance. Each scan processes
    `block_words` benchmark words, which affects performance but not results.

    For longer items, matching `passage_pieces` consecutive pieces with fewer edits than pieces is
    enough, so the defaults detect any run of 25 unchanged words. Use None to match only full items.
    """

    words_per_error: int = 5
    min_words: int = 5
    block_words: int = 500_000
    passage_pieces: int | None = 6

    def __post_init__(self) -> None:
        if self.words_per_error < 2 or min(self.min_words, self.block_words) < 1:
            raise ValueError(f"invalid settings: {self}")
        if self.passage_pieces is not None and self.passage_pieces < 2:
            raise ValueError("a passage must have at least two pieces")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: EditMatching = EditMatching(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and matching item in `benchmark` (`item_id`, `text`).

    `distance` is the minimum word-level edit distance. `start` and `end` (exclusive) are code point
    offsets of the first match at that distance. `item_start` and `item_end` are word offsets of the
    matched part of the item: the full item if it matches, otherwise its closest passage.
    """
    with stash_scope(docs.sparkSession) as persist_result:
        matches = _scan_benchmark(
            docs.select(col(key).alias("key"), text), benchmark, settings
        )
        return persist_result(matches.withColumnRenamed("key", key))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: EditMatching = EditMatching(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop documents that contain a `benchmark` item or a passage from one."""
    join_key = row_key(key, xxhash64(text))
    with stash_scope(docs.sparkSession) as persist_result:
        matches = _scan_benchmark(docs.select(join_key, text), benchmark, settings)
        return exclude_keys(docs, join_key, persist_result(matches.select("key")))


def find_best_match_end(
    pattern: Sequence[str], words: Iterable[str]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `words`."""
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, word in enumerate(words, start=1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class _BenchmarkItem:
    """A benchmark item, split at the word offsets `cuts` into k + 1 pieces to allow k edits."""

    def __init__(self, item_id: int | None, words: list[str], words_per_error: int):
        self.item_id, self.words = item_id, words
        n_pieces = len(words) // words_per_error + 1
        self.cuts = [len(words) * i // n_pieces for i in range(n_pieces + 1)]

    def closest(
        self, text: list[str], hits: Hits, passage_pieces: int | None
    ) -> Match | None:
        """Return the best full match in `text`, falling back to the best passage match or None."""
        pieces = range(len(self.cuts) - 1)
        full_match = self._verified(pieces, text, hits)
        if full_match or passage_pieces is None or len(pieces) <= passage_pieces:
            return full_match
        passages = (
            pieces[i : i + passage_pieces] for i in pieces[: 1 - passage_pieces]
        )
        return min(
            filter(None, (self._verified(p, text, hits) for p in passages)),
            default=None,
        )

    def _verified(self, pieces: range, text: list[str], hits: Hits) -> Match | None:
        item_start = self.cuts[pieces.start]
        item_end = self.cuts[pieces.stop]
        starts = sorted(
            {start for piece_index in pieces for start in hits.get(piece_index, ())}
        )
        if not starts:
            return None
        pattern = self.words[item_start:item_end]
        max_edits = len(pieces) - 1
        windows = _merge_windows(
            (max(0, s + item_start - max_edits), s + item_end + max_edits)
            for s in starts
        )
        candidates = (
            (find_best_match_end(pattern, text[low:high]), low) for low, high in windows
        )
        distance, end = min(
            (distance, low + end) for (distance, end), low in candidates
        )
        if distance > max_edits:
            return None
        lookback = text[max(0, end - len(pattern) - max_edits) : end]
        _, length = find_best_match_end(pattern[::-1], reversed(lookback))
        return distance, end - length, end, item_start, item_end


class _Matcher:
    """Matches a block of benchmark items using an Aho-Corasick automaton over their pieces."""

    def __init__(self, items: Sequence[_BenchmarkItem], passage_pieces: int | None):
        self._passage_pieces = passage_pieces
        items_by_piece = defaultdict(list)
        for item in items:
            for i, (start, end) in enumerate(pairwise(item.cuts)):
                items_by_piece[_join_and_pad(item.words[start:end])].append((item, i))
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._owners = list(items_by_piece.values())
        for i, piece in enumerate(items_by_piece):
            self._pieces.add_word(piece, i)
        self._pieces.make_automaton()

    def matches(self, text: str) -> list[tuple]:
        """Return the items found in `text`, as tuples in `_MATCH_FIELDS` order."""
        normalized_text = _join_and_pad(_WORD.findall(text)).casefold()
        hits = self._hits(normalized_text)
        words = normalized_text.split() if hits else []
        closest = {
            item: item.closest(words, hits[item], self._passage_pieces) for item in hits
        }
        verified = [(item, *match) for item, match in closest.items() if match]
        spans = [word.span() for word in _WORD.finditer(text)] if verified else []
        return [
            (
                item.item_id,
                len(item.words),
                distance,
                spans[start][0],
                spans[end - 1][1],
                *item_span,
            )
            for item, distance, start, end, *item_span in verified
        ]

    def _hits(self, normalized_text: str) -> dict[_BenchmarkItem, Hits]:
        hits = defaultdict(lambda: defaultdict(set))
        n_words = prev_position = 0
        for position, piece_id in self._pieces.iter(normalized_text):
            n_words += normalized_text.count(" ", prev_position, position)
            prev_position = position
            for item, piece_index in self._owners[piece_id]:
                hits[item][piece_index].add(n_words - item.cuts[piece_index + 1])
        return hits


def _join_and_pad(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows so no word is verified twice. Expects ascending order."""
    merged = []
    for low, high in windows:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged


def _item_blocks(
    benchmark: DataFrame, settings: EditMatching
) -> Iterator[list[_BenchmarkItem]]:
    items = checkpoint_to_parquet(
        benchmark.select("item_id", "text").dropna(subset="text").distinct()
    )
    block, n_words = [], 0
    for item_id, text in items.toLocalIterator():
        words = [word.casefold() for word in _WORD.findall(text)]
        if len(words) >= settings.min_words:
            block.append(_BenchmarkItem(item_id, words, settings.words_per_error))
            n_words += len(words)
        if n_words >= settings.block_words:
            yield block
            block, n_words = [], 0
    if block:
        yield block


def _scan_benchmark(
    docs: DataFrame, benchmark: DataFrame, settings: EditMatching
) -> DataFrame:
    """Scan `(key, text)` rows once per benchmark block and union the matches."""
    docs = docs.toDF("key", "text")
    null_cols = (lit(None).cast("bigint").alias(name) for name in _MATCH_FIELDS)
    block_matches = (
        _scan_block(docs, _Matcher(block, settings.passage_pieces))
        for block in _item_blocks(benchmark, settings)
    )
    return reduce(
        DataFrame.unionByName, block_matches, docs.select("key", *null_cols).limit(0)
    )


def _scan_block(docs: DataFrame, matcher: _Matcher) -> DataFrame:
    matcher_bc = broadcast_with_class(docs.sparkSession, matcher)
    arrow_type = pa.list_(pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64())))

    @arrow_udf(
        f"array<struct<{', '.join(f'`{name}`: bigint' for name in _MATCH_FIELDS)}>>"
    )
    def find_item_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(matcher_bc.value.matches, iter_decoded_texts(texts))), arrow_type
        )

    try:
        return checkpoint_to_parquet(
            docs.select("key", inline(find_item_matches("text")))
        )
    finally:
        matcher_bc.destroy()
