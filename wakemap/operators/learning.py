"""Models that impute undeclared vessel attributes and cross-check the cell classification.

Models are trained on the cluster with MLlib. The fitted parameters are then embedded in a SQL
expression, so scoring runs as part of the scan and stays in generated code.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from wakemap.execution import run_concurrently, materialize, sql
from wakemap.functions.literals import double, weighted_sum
from wakemap.functions.numeric import TOLERANCE
from wakemap.functions.reports import (
    COMMERCIAL_CODE,
    DECLARED_AT_REST,
    STATIONARY_SOG,
    STATUS_UNDER_WAY,
)
from wakemap.operators.classify import IS_COMMERCIAL
from wakemap.operators.grid import CELL_KEY
from wakemap.operators.scope import REGION_WINDOW

# Hold out entire vessels so that data leakage does not inflate the measured accuracy.
HELD_OUT = "mmsi % 5 = 0 AS held_out"
CLUSTERS = 4


def _assemble_features(
    df: DataFrame, features: Sequence[str], *extra_exprs: str
) -> DataFrame:
    return df.select(
        array_to_vector(F.expr(f"array({', '.join(features)})")).alias("features"),
        *sql(*extra_exprs),
    )


def fit_probability(
    examples_df: DataFrame, label: str, features: Sequence[str], weight: str = "1"
) -> str:
    """Fit a logistic regression and return its predicted probability as a non-null SQL expression.

    Falls back to the Laplace-smoothed positive rate if the training data is empty or has only one class.
    """
    filled_features = [f"nvl(double({feature}), 0D)" for feature in features]
    training_df = materialize(
        _assemble_features(
            examples_df,
            filled_features,
            f"double({label}) AS label",
            f"double({weight}) AS weight",
        )
    )
    positive_weight, total_weight = training_df.selectExpr(
        "nvl(sum(label * weight), 0)", "nvl(sum(weight), 0)"
    ).first()
    if positive_weight in (0, total_weight):
        return double((positive_weight + 1) / (total_weight + 2))
    model = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    ).fit(training_df)
    coefficients = [model.intercept, *model.coefficients]
    return f"1 / (1 + exp(-{weighted_sum(coefficients, ['1', *filled_features])}))"


def score_at_rest(reports: DataFrame) -> DataFrame:
    """Score each valid report with the probability that its vessel is anchored or moored.

    Features are coarsely binned, so a single pass aggregates the labelled reports into a few thousand
    weighted examples, and training iterates only over those.
    """
    input_exprs = {
        "half_knots": "floor(2 * sog)",
        "size_step": "floor(least(greatest(nvl(length, 0), 0), 400) / 50)",
        "class_a": "transceiver = 'A'",
        "commercial": COMMERCIAL_CODE,
        "has_heading": "heading BETWEEN 0 AND 359",
    }
    label_expr = f"CASE WHEN {DECLARED_AT_REST} THEN true WHEN status = {STATUS_UNDER_WAY} THEN false END"
    features_df = reports.selectExpr(
        *(
            "mmsi",
            "base_date_time",
            "sog",
            "status",
            f"{label_expr} AS declared_rest",
            HELD_OUT,
        ),
        *(f"{expr} AS {name}" for name, expr in input_exprs.items()),
    )
    examples_df = (
        features_df.filter("declared_rest IS NOT NULL AND NOT held_out")
        .groupBy("declared_rest", *input_exprs)
        .count()
    )
    features = [
        "half_knots < 1",
        f"half_knots < {2 * STATIONARY_SOG}",
        "ln(1 + half_knots)",
        *list(input_exprs)[1:],
    ]
    probability_expr = fit_probability(
        examples_df, "declared_rest", features, weight="count"
    )
    return features_df.selectExpr(
        f"* EXCEPT ({', '.join(input_exprs)})", f"{probability_expr} AS p_rest"
    )


def score_commercial(reports: DataFrame) -> DataFrame:
    """Score each vessel with the probability that it is a cargo ship or tanker, based on size and behaviour."""
    feature_aggs = {
        "log_length": "avg(if(length > 0, ln(length), NULL))",
        "log_width": "avg(if(width > 0, ln(width), NULL))",
        "log_draft": "avg(if(draft > 0, log1p(draft), NULL))",
        "class_a_share": "avg(int(upper(transceiver) = 'A'))",
        "status_share": "count(status) / count(*)",
        "declared_rest_share": f"count_if({DECLARED_AT_REST}) / count(*)",
        "cruising_sog": f"avg(if(sog >= {STATIONARY_SOG}, sog, NULL))",
    }
    known_type_count = "count_if(vessel_type != 0)"
    vessels_df = materialize(
        reports.groupBy("mmsi").agg(
            *sql(
                "count(*) AS pings",
                f"if({known_type_count} > 0, 2 * count_if({COMMERCIAL_CODE}) > {known_type_count}, NULL) AS declared",
            ),
            *sql(
                HELD_OUT, *(f"{expr} AS {name}" for name, expr in feature_aggs.items())
            ),
        )
    )
    features = [
        *feature_aggs,
        *(
            f"{name} IS NULL"
            for name in ("log_length", "log_width", "log_draft", "cruising_sog")
        ),
    ]
    probability_expr = fit_probability(
        vessels_df.filter("declared IS NOT NULL AND NOT held_out"), "declared", features
    )
    return vessels_df.selectExpr(
        "mmsi",
        "pings",
        "declared AS declared_commercial",
        "held_out",
        f"{probability_expr} AS p_commercial",
    )


def cluster_cells(
    classified_df: DataFrame, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Assign commercial cells to four k-means clusters, using features standardised per region and window.

    K-means can converge to a poor local optimum, so the lowest-cost model across ``seeds`` is used.
    """
    feature_exprs = {
        "z_vessels": "ln(1 + vessels)",
        "z_pings": "ln(1 + pings)",
        "z_sog": "median_sog",
    }
    commercial_df = classified_df.filter(IS_COMMERCIAL)
    stats_df = commercial_df.groupBy(*REGION_WINDOW).agg(
        *sql(
            *(
                f"struct(avg({expr}) AS mean, stddev_pop({expr}) AS spread) AS {name}"
                for name, expr in feature_exprs.items()
            )
        )
    )
    z_score_exprs = (
        f"if({name}.spread < {double(TOLERANCE)}, 0D, ({expr} - {name}.mean) / {name}.spread) AS {name}"
        for name, expr in feature_exprs.items()
    )
    scaled_df = materialize(
        commercial_df.join(broadcast(stats_df), list(REGION_WINDOW)).selectExpr(
            *CELL_KEY, "label", *z_score_exprs
        )
    )
    if scaled_df.isEmpty():
        return scaled_df.selectExpr("*", "0 AS cluster_id")

    spark = scaled_df.sparkSession
    point_counts_df = scaled_df.groupBy(*feature_exprs).count()
    training_df = materialize(
        _assemble_features(
            point_counts_df, list(feature_exprs), "double(count) AS weight"
        )
    )
    estimators = (
        KMeans(k=CLUSTERS, weightCol="weight", seed=seed, maxIter=50, tol=0.01)
        for seed in seeds
    )
    models = run_concurrently(
        spark, *(partial(estimator.fit, training_df) for estimator in estimators)
    )
    centres = sorted(
        map(
            tuple,
            min(models, key=lambda model: model.summary.trainingCost).clusterCenters(),
        )
    )
    distance_exprs = (
        f"struct({' + '.join(f'pow({name} - {double(coord)}, 2)' for name, coord in zip(feature_exprs, centre))} AS d, {k} AS id)"
        for k, centre in enumerate(centres)
    )
    return scaled_df.selectExpr(
        "*", f"array_min(array({', '.join(distance_exprs)})).id AS cluster_id"
    )
