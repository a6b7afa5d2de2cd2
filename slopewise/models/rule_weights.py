"""Calibration of hazard rule weights on labelled sites."""

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, col, lit

from slopewise.functions.labels import class_count_aggs, log_loss
from slopewise.functions.rules import POINTS_PER_LOG_ODDS, Bands, Category, Linear, Term
from slopewise.operators.sampling import require_both_classes
from slopewise.runtime import cached, create_local_df

# The terms of the eight-factor rule, each with a weight of 1.
UNIT_TERMS: Mapping[str, Term] = {
    "slope": Linear("slope", 1, centre=20),
    "rainfall": Linear("rainfall", 1, centre=80),
    "twi": Linear("twi", 1, centre=8),
    "curvature": Linear("curvature", 1),
    "mudstone": Category("lithology", "Mudstone", 1),
    "granite": Category("lithology", "Granite", 1),
    "fault_near": Bands("fault_distance", ((500, 1),)),
    "river_near": Bands("river_distance", ((300, 1),)),
    "river_mid": Bands("river_distance", ((300, 0), (800, 1))),
    "road_near": Bands("road_distance", ((200, 1),)),
    "road_mid": Bands("road_distance", ((200, 0), (500, 1))),
}


def fit_weights(df: DataFrame, terms: Mapping[str, Term] = UNIT_TERMS) -> DataFrame:
    """Fit the maximum-likelihood `weight`, in rule points, of the intercept and each term.

    `df` must contain only usable sites. The model is an unpenalised logistic regression, solved
    in a few passes by MLlib's iteratively reweighted least squares (IRLS). Terms that are 0 in
    every row get weight 0.
    """
    terms_df = df.select(
        "label", *(term.points().alias(name) for name, term in terms.items())
    )
    with cached(terms_df):
        nonzero_aggs = (bool_or(col(name) != 0).alias(name) for name in terms)
        stats = terms_df.agg(*class_count_aggs(), *nonzero_aggs).first()
        require_both_classes((stats.n_safe, stats.n_landslide))

        input_cols = [name for name in terms if stats[name]]
        train_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(terms_df)
        model = GeneralizedLinearRegression(family="binomial", tol=1e-8).fit(train_df)
        coefs = dict(
            zip(input_cols, model.coefficients.toArray().tolist(), strict=True)
        )
        log_odds = sum(
            (col(name) * coefs[name] for name in input_cols), lit(model.intercept)
        )
        loss = terms_df.agg(avg(log_loss(log_odds))).first()[0]

    coefs = {"intercept": model.intercept, **dict.fromkeys(terms, 0.0), **coefs}
    n_sites = stats.n_safe + stats.n_landslide
    return create_local_df(
        df.sparkSession,
        (
            (name, POINTS_PER_LOG_ODDS * coef, n_sites, loss)
            for name, coef in coefs.items()
        ),
        "term string, weight double, n_sites bigint, log_loss double",
    )
