"""Ridge regression on standardised features."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from wattloom.sources.inputs import create_local_dataframe

_SCHEMA = (
    "term string, weight double, feature_mean double, feature_sd double, n_rows bigint"
)


def fit_ridge(
    df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> DataFrame:
    """Fit a ridge regression, minimising MSE plus `penalty` times the sum of squared weights.

    Rows with missing values are dropped. Features are scaled by their population standard
    deviation so that weights are comparable; constant features get a weight of 0.
    Returns one row for the intercept and one per feature.
    """
    columns = [*features, label]
    complete_df = df.dropna(subset=columns)
    stat_exprs = (
        f"struct(avg({c}), if(min({c}) = max({c}), 0D, stddev_pop({c})))"
        for c in columns
    )
    n_rows, *stats = complete_df.selectExpr("count(*)", *stat_exprs).first()
    if not n_rows:
        return create_local_dataframe(df.sparkSession, [], _SCHEMA)
    mean, sd = ({name: pair[i] for name, pair in zip(columns, stats)} for i in (0, 1))

    active_features = [name for name in features if sd[name] and sd[label]]
    weights = {}
    if active_features:
        # MLlib divides the penalty by the label's standard deviation, so standardise the label too.
        scaled_exprs = (
            f"({c} - ({mean[c]!r}D)) / {sd[c]!r}D AS {c}"
            for c in [*active_features, label]
        )
        assembler = VectorAssembler(inputCols=active_features, outputCol="features")
        regression = LinearRegression(
            labelCol=label, regParam=penalty, standardization=False, solver="normal"
        )
        model = regression.fit(
            assembler.transform(complete_df.selectExpr(*scaled_exprs))
        )
        weights = dict(
            zip(active_features, (model.coefficients.toArray() * sd[label]).tolist())
        )

    terms = [{"term": "intercept", "weight": mean[label]}] + [
        {
            "term": c,
            "weight": weights.get(c, 0.0),
            "feature_mean": mean[c],
            "feature_sd": sd[c],
        }
        for c in features
    ]
    return create_local_dataframe(
        df.sparkSession, ({**term, "n_rows": n_rows} for term in terms), _SCHEMA
    )
