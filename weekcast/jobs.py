"""Named jobs: each reads the raw tables under ``base_dir`` and returns a DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the five
inputs as ``<name>.parquet``.  Jobs that store a table write it under the
shared folder named by ``spark.checkpoint.dir`` (or under ``out_dir`` when
given) and return the stored rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.operators import asof, demand, profiles, quality, sketches
from weekcast.operators import lags as L
from weekcast.operators import weekly as W
from weekcast.plans import features as FP
from weekcast.session import fresh_path
from weekcast.sources import tables as T
from weekcast.sources.stored import write_table
from weekcast.sources.tables import SALES_KEYS, WEEK


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.weekly_sales(T.read_orders(spark, base_dir))


# Weekly tables -------------------------------------------------------------

def weekly_sales(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count orders per week and code combination and store the table ordered by week and model."""
    path = out_dir or fresh_path(spark, "weekly_sales")
    return write_table(_sales(spark, base_dir), path, order_by=[WEEK, T.MODEL])


def price_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price-list entries as (day, model) pairs."""
    return asof.price_days(T.read_prices(spark, base_dir))


def weekly_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes per week and model."""
    return W.weekly_quotes(T.read_quotes(spark, base_dir))


def weekly_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consumer-credit rate observations by week."""
    return W.weekly_rates(T.read_rate_sheet(spark, base_dir))


def weekly_rate_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """One consumer-credit rate per week."""
    return W.weekly_rate_mean(T.read_rate_sheet(spark, base_dir))


def recent_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock rows from 2017 on, unchanged."""
    return W.recent_availability(T.read_stock(spark, base_dir))


def stock_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units available per Monday week and model, restatements averaged."""
    return W.stock_by_week(T.read_stock(spark, base_dir))


# Features ------------------------------------------------------------------

def enriched_weekly_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly sales rows with quotes, rate and stock attached."""
    return FP.panel_from(spark, base_dir)


def lag_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows paired with the same model's rows 0-52 weeks earlier."""
    return L.lag_pairs(FP.panel_from(spark, base_dir))


def feature_matrix(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the 216-column feature table."""
    path = out_dir or fresh_path(spark, "feature_matrix")
    return FP.write_features(FP.features_from(spark, base_dir), path)


def pruned_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature table with quote, stock and rate lags cut at 12 weeks."""
    return FP.prune_features(FP.features_from(spark, base_dir))


def lag_features_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-zero feature lags in long form."""
    return L.long_lags(L.weekly_means(FP.panel_from(spark, base_dir)))


def week_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sold weeks with month, ISO week and quarter."""
    return FP.calendar_weeks(_sales(spark, base_dir))


def row_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stable identifier of each feature row from its natural key."""
    return FP.row_ids(_sales(spark, base_dir).select(*SALES_KEYS))


def lag_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of feature rows with no history per year and measure."""
    return profiles.lag_coverage(FP.features_from(spark, base_dir))


# Price lists ---------------------------------------------------------------

def asof_price_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models on the list in force for each sold week."""
    return asof.asof_price_snapshot(_sales(spark, base_dir), T.read_prices(spark, base_dir))


def weekly_list_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sold model and week with its price on the list in force."""
    return asof.weekly_list_price(_sales(spark, base_dir), T.read_prices(spark, base_dir))


def listed_model_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly sales rows flagged by list membership."""
    return asof.listed_model_sales(_sales(spark, base_dir), T.read_prices(spark, base_dir))


def price_list_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models added and removed between consecutive lists."""
    return asof.price_list_changes(T.read_prices(spark, base_dir))


# Demand ----------------------------------------------------------------------

def sales_lags_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lags as they stood when each week began, beside their final values."""
    return demand.sales_lags_as_known(T.read_orders(spark, base_dir))


def branch_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's weekly forecast split over the branches."""
    return demand.branch_forecast(T.read_orders(spark, base_dir))


def weekly_sales_nowcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where recent weeks' orders will end once late ones are loaded."""
    return demand.weekly_sales_nowcast(T.read_orders(spark, base_dir))


def lost_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders in weeks without stock against those the quotes usually bring."""
    return demand.lost_sales(_sales(spark, base_dir), W.weekly_quotes(T.read_quotes(spark, base_dir)), T.read_stock(spark, base_dir))


# Data quality ----------------------------------------------------------------

def quarantine_null_keys(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order rows missing a grouping field, stored in their own table."""
    path = out_dir or fresh_path(spark, "quarantine")
    return write_table(quality.quarantine_null_keys(T.read_orders(spark, base_dir)), path)


def duplicate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order numbers delivered more than once."""
    return quality.duplicate_orders(T.read_orders(spark, base_dir))


def stock_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock (week, model) pairs with several rows."""
    return quality.stock_duplicates(T.read_stock(spark, base_dir))


def availability_misaligned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock rows not dated a Monday at midnight."""
    return quality.availability_misaligned(T.read_stock(spark, base_dir))


def rate_sheet_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate observations per week."""
    return quality.rate_sheet_report(T.read_rate_sheet(spark, base_dir))


def model_attribute_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models sold under several code combinations."""
    return quality.model_attribute_conflicts(_sales(spark, base_dir))


def model_code_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model codes stored in several spellings."""
    return quality.model_code_variants(
        T.read_orders(spark, base_dir), T.read_quotes(spark, base_dir),
        T.read_prices(spark, base_dir), T.read_stock(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load delays of order rows per order week."""
    return quality.late_arrivals(T.read_orders(spark, base_dir))


def quote_double_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes submitted twice within two minutes."""
    return quality.quote_double_submissions(T.read_quotes(spark, base_dir))


# Profiles ------------------------------------------------------------------

def distinct_sales_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold weeks with model and order counts."""
    return profiles.distinct_sales_weeks(_sales(spark, base_dir))


def model_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last appearance of each model code in each input."""
    return profiles.model_lifecycle(
        T.read_orders(spark, base_dir), T.read_quotes(spark, base_dir),
        T.read_prices(spark, base_dir), T.read_stock(spark, base_dir))


def weeks_of_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks of supply per model and week."""
    return profiles.weeks_of_supply(W.stock_by_week(T.read_stock(spark, base_dir)), _sales(spark, base_dir))


def unmatched_quote_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models quoted but never ordered."""
    return profiles.unmatched_quote_models(T.read_quotes(spark, base_dir), T.read_orders(spark, base_dir))


def branch_weekly_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per week, branch and model."""
    return profiles.branch_weekly_orders(T.read_orders(spark, base_dir))


def sales_series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span and gaps of each model's weekly series."""
    return profiles.sales_series_gaps(_sales(spark, base_dir))


def sales_trend_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly orders per brand and line with a trailing 13-week moving average."""
    return profiles.sales_trend_by_brand(_sales(spark, base_dir))


def sales_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's mean weekly orders per ISO week of the year, relative to its usual week."""
    return profiles.sales_seasonality(_sales(spark, base_dir))


def price_change_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of a model in the four weeks before and after each change of its list price."""
    return profiles.price_change_effect(_sales(spark, base_dir), T.read_prices(spark, base_dir))


def weekly_demand_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes next to orders per week and model."""
    return profiles.weekly_demand_funnel(_sales(spark, base_dir), W.weekly_quotes(T.read_quotes(spark, base_dir)))


# Sketches ------------------------------------------------------------------

def approx_distinct_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct salespeople per week and model."""
    return sketches.approx_distinct_sellers(T.read_quotes(spark, base_dir))


def approx_models_per_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct models ordered and quoted per week."""
    return sketches.approx_models_per_week(T.read_orders(spark, base_dir), T.read_quotes(spark, base_dir))


def approx_weekly_sales_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of weekly sales per model."""
    return sketches.approx_weekly_sales_quantiles(_sales(spark, base_dir))


def heavy_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models holding at least 1% of order rows."""
    return sketches.heavy_models(T.read_orders(spark, base_dir))


# Evaluation and training -----------------------------------------------------

def time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows assigned to each history window's training set or the test period."""
    from weekcast.plans import evaluation as EV
    split = EV.time_split(_sales(spark, base_dir).select(*SALES_KEYS))
    return split.select("historia", *SALES_KEYS, "role")


def assign_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded holdout and folds of each window's training rows."""
    from weekcast.plans import evaluation as EV
    return EV.assign_folds(_sales(spark, base_dir))


def baseline_mean_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-period accuracy of each window's mean weekly sales."""
    from weekcast.plans import evaluation as EV
    return EV.baseline_mean_model(W.mean_weekly_sales(_sales(spark, base_dir)))


def experiment(spark: SparkSession, base_dir: str, config=None, path: str | None = None,
               features: DataFrame | None = None, until: str = "scored"):
    """The resumable training experiment over the tables in ``base_dir``.

    Without ``path`` it lives in the shared folder under a name derived from
    the input files and the configuration, so reruns on unchanged inputs resume
    or reuse it and changed inputs start a new one.  ``features``, the full
    feature table if the caller has already built it, seeds the experiment's
    stored copy instead of a rebuild.  ``until`` names the last step needed.
    """
    from weekcast.plans.training import Experiment, ExperimentConfig, input_fingerprint
    from weekcast.session import work_path
    from weekcast.sources.stored import VersionedTable
    config = config or ExperimentConfig()
    if path is None:
        inputs = [T.table_path(base_dir, t) for t in (T.ORDERS, T.QUOTES, T.STOCK, T.RATES)]
        path = work_path(spark, "experiments", f"{input_fingerprint(spark, inputs)}-{config.key()}")
    stored = VersionedTable(spark, f"{path}/features")
    if stored.latest() is None:
        full = features if features is not None else FP.features_from(spark, base_dir)
        stored.commit(FP.prune_features(full).orderBy(WEEK, T.MODEL))
    return Experiment(spark, stored.read(), path, config).run(until=until)


def compare_regressors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated leaderboard of regressor families per history length."""
    return experiment(spark, base_dir, until="compared").table("leaderboard")


def tune_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-search candidates of each history's winning family."""
    return experiment(spark, base_dir, until="tuned").table("tuning")


def train_and_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-week predictions of each history's tuned model."""
    return experiment(spark, base_dir).table("predictions")


def history_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window sizes, winning family and test accuracy per history length."""
    return experiment(spark, base_dir).table("summary")


def forecast_by_model_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-period accuracy of the tuned models per history length and vehicle model."""
    from weekcast.plans import evaluation as EV
    return EV.accuracy_by_model_horizon(experiment(spark, base_dir).table("predictions"))


def score_with_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload each saved tuned model and score the test rows."""
    from pyspark.ml import PipelineModel
    from pyspark.sql import functions as F
    from weekcast.plans import evaluation as EV
    exp = experiment(spark, base_dir, until="tuned")
    tests = EV.test_rows(exp.features)
    parts = []
    for h in exp.with_model():
        model = PipelineModel.load(exp.model_path(h, "tuned"))
        parts.append(model.transform(tests).select(
            F.lit(h).cast("int").alias("historia"), *SALES_KEYS,
            F.col("VENTAS_0").cast("double").alias("VENTAS_0"),
            F.col("prediction").cast("double").alias("prediction_label")))
    if not parts:
        return exp.table("predictions")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prepare_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictor vectors per history: preprocessing fitted on the window's fitting rows only.

    Rows are the window's fitting rows ('train'), its holdout ('holdout') and the
    test weeks ('test'); ``features`` is the assembled predictor vector as an array.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F
    from weekcast.plans import estimators as E
    from weekcast.plans import evaluation as EV
    from weekcast.plans.training import numeric_predictors
    # Stored once: every fit below reads the table several times.
    stored = write_table(FP.prune_features(FP.features_from(spark, base_dir)), fresh_path(spark, "prepare_features"))
    features = stored.withColumn(E.LABEL, F.col("VENTAS_0").cast("double"))
    parts = []
    for h in EV.HISTORIES:
        rows = EV.with_folds(EV.training_rows(features, h), h)
        fit_rows = rows.where(~F.col("holdout"))
        prep = Pipeline(stages=E.preprocessing_stages(fit_rows, numeric_predictors())).fit(fit_rows)
        tagged = rows.withColumn("role", F.when(F.col("holdout"), "holdout").otherwise("train")).drop(
            "holdout", "fold").unionByName(EV.test_rows(features).withColumn("role", F.lit("test")))
        parts.append(prep.transform(tagged).select(
            F.lit(h).cast("int").alias("historia"), *SALES_KEYS, "role",
            F.col(E.LABEL).alias("VENTAS_0"), vector_to_array(E.FEATURES).alias("features")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stored_features(spark: SparkSession, base_dir: str, name: str, pruned: bool = True) -> DataFrame:
    """The feature table, stored since its readers pass over it more than once."""
    features = FP.features_from(spark, base_dir)
    return write_table(FP.prune_features(features) if pruned else features, fresh_path(spark, name))


def lag_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of every lag with the week's sales."""
    from weekcast.plans import forecasts
    return forecasts.lag_signal(FP.features_from(spark, base_dir))


def predictor_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every lag of the test weeks has moved from the values trained on, which tells when to retrain."""
    from weekcast.plans import drift
    return drift.predictor_drift(FP.prune_features(FP.features_from(spark, base_dir)))


def forecast_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales forecasts with a range meant to hold nine of ten outcomes."""
    from weekcast.plans import forecasts
    return forecasts.forecast_ranges(_stored_features(spark, base_dir, "forecast_ranges"))


def monthly_retraining_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy month by month, with and without retraining."""
    from weekcast.plans import forecasts
    return forecasts.monthly_retraining_backtest(_stored_features(spark, base_dir, "monthly_backtest"))


def variable_set_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy with all lags, fewer lags, and without single inputs."""
    from weekcast.plans import forecasts
    return forecasts.variable_set_comparison(_stored_features(spark, base_dir, "variable_sets", pruned=False))


def coming_weeks_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly sales forecasts for the 12 weeks after the last sold week; the models are stored beside them."""
    from weekcast.plans import forecasts
    return forecasts.coming_weeks(FP.panel_from(spark, base_dir), out_dir or fresh_path(spark, "coming_weeks"))


def forecast_end_to_end(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """From the five raw inputs to stored weekly sales, features, models and the run log.

    Models are trained in the shared experiment for these inputs and the
    default configuration, the one the training jobs read, so a rerun on
    unchanged inputs reuses its finished histories and a stopped run resumes
    at the first unfinished one.  With ``out_dir`` everything, the experiment
    included, is built afresh under that folder.
    """
    root = out_dir or fresh_path(spark, "forecast")
    orders, prices = T.read_orders(spark, base_dir), T.read_prices(spark, base_dir)
    quotes, stock = T.read_quotes(spark, base_dir), T.read_stock(spark, base_dir)
    rates = T.read_rate_sheet(spark, base_dir)
    sales = write_table(W.weekly_sales(orders), f"{root}/weekly_sales", order_by=[WEEK, T.MODEL])
    # Stored beside the weekly sales for the as-of price jobs; training does not read it.
    write_table(asof.price_days(prices), f"{root}/price_days")
    features = FP.write_features(
        FP.feature_matrix(sales, W.weekly_quotes(quotes), W.weekly_rates(rates), W.recent_availability(stock)),
        f"{root}/features")
    if out_dir is None:
        return experiment(spark, base_dir, features=features).runs.read()
    from weekcast.plans.training import Experiment
    return Experiment(spark, FP.prune_features(features), f"{root}/experiment").run().runs.read()


# Incremental, streaming and file jobs -----------------------------------------

def weekly_sales_incremental(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge yearly load batches of orders into the stored weekly sales table."""
    from weekcast.operators import incremental as INC
    orders = T.read_orders(spark, base_dir)
    root = out_dir or fresh_path(spark, "weekly_sales_incremental")
    return INC.weekly_sales_incremental(spark, orders, f"{root}/table", INC.load_batches(orders))


# Default backfill: the second half of 2024 is rebuilt after the 2025 loads.
BACKFILL_LOAD_TIME = "2025-01-01"
BACKFILL_FROM_WEEK = "2024-07-01"
BACKFILL_TO_WEEK = "2025-01-06"


def weekly_sales_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          load_time: str = BACKFILL_LOAD_TIME, from_week: str = BACKFILL_FROM_WEEK,
                          to_week: str = BACKFILL_TO_WEEK) -> DataFrame:
    """Rebuild a range of stored weeks after late and corrected orders."""
    import datetime as dt
    from weekcast.operators import incremental as INC
    root = out_dir or fresh_path(spark, "weekly_sales_backfill")
    return INC.weekly_sales_backfill(spark, T.read_orders(spark, base_dir), f"{root}/table",
                                     dt.datetime.fromisoformat(load_time), from_week, to_week)


def order_latest_version(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current-state order table: the latest loaded version of each order number."""
    from weekcast.operators import incremental as INC
    orders = T.read_orders(spark, base_dir)
    root = out_dir or fresh_path(spark, "order_latest_version")
    buckets = INC.buckets_for(orders.count())
    return INC.order_latest_version(spark, orders, f"{root}/table", INC.load_batches(orders), buckets)


def _stream_table(spark: SparkSession, root: str) -> DataFrame:
    from weekcast.sources.stored import VersionedTable
    return VersionedTable(spark, f"{root}/table").read()


# Files per micro-batch when a stored table is streamed.
FILES_PER_BATCH = 1000


def _feed(spark: SparkSession, base_dir: str, table: str) -> dict:
    """Where a table's files lie: in a folder of its name, or as one file beside the others."""
    from weekcast.sources.stored import Paths
    path = T.table_path(base_dir, table)
    folder = Paths(spark).is_folder(path)
    return {"source": path if folder else base_dir, "pattern": "*.parquet" if folder else f"{table}.parquet",
            "max_files": FILES_PER_BATCH}


def order_dedup_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the order feed, dropping exact re-deliveries."""
    from weekcast.streaming import feeds
    root = out_dir or fresh_path(spark, "order_dedup_stream")
    return feeds.order_dedup_stream(spark, root=root, **_feed(spark, base_dir, T.ORDERS))


def weekly_sales_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the order feed into the weekly sales table, late rows included."""
    from weekcast.streaming import feeds
    root = out_dir or fresh_path(spark, "weekly_sales_stream")
    feeds.weekly_sales_stream(spark, root=root, **_feed(spark, base_dir, T.ORDERS))
    return _stream_table(spark, root)


def weekly_quotes_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the quote feed into weekly quote counts."""
    from weekcast.streaming import feeds
    root = out_dir or fresh_path(spark, "weekly_quotes_stream")
    feeds.weekly_quotes_stream(spark, root=root, **_feed(spark, base_dir, T.QUOTES))
    return _stream_table(spark, root)


def stock_by_week_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the stock feed into weekly units available per model."""
    from weekcast.streaming import feeds
    root = out_dir or fresh_path(spark, "stock_by_week_stream")
    feeds.stock_by_week_stream(spark, root=root, **_feed(spark, base_dir, T.STOCK))
    return _stream_table(spark, root)


def quote_double_submission_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the quote feed, flagging quotes submitted twice within two minutes."""
    from weekcast.streaming import feeds
    root = out_dir or fresh_path(spark, "quote_double_submission_stream")
    return feeds.quote_double_submission_stream(spark, root=root, **_feed(spark, base_dir, T.QUOTES))


def export_weekly_sales_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the weekly sales table as Feather files and read the export back."""
    from weekcast.sources import files
    root = out_dir or fresh_path(spark, "weekly_sales_export")
    sales = _sales(spark, base_dir)
    files.write_feather_files(sales, root)
    return files.read_latest_export(spark, root, sales.schema)
