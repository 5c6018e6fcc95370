"""Customer risk profiles, feature engineering and the default probability model."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.debtors import or_unknown
from duewatch.functions.money import ratio, total
from duewatch.functions.scaling import clamp, signed_log_scale
from duewatch.operators.books import is_receipt, ledger_invoices, filter_posted_as_of
from duewatch.operators.feeds import deduplicate_by_key
from duewatch.operators.joins import lookup_join
from duewatch.operators.metrics import merge_customer_metrics

# Lookback window for recent activity, in days before the reporting time.
RECENT_DAYS = 120
# Pseudocount that smooths bounce and write-off rates so that a single incident cannot dominate.
_CLEAN_INVOICES = 5


def build_customer_profiles(
    debtors: DataFrame, ledger: DataFrame, settlements: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per customer found in any input, using transactions posted by `as_of`."""
    ledger = filter_posted_as_of(ledger, as_of)
    settlements = filter_posted_as_of(settlements, as_of)
    lookback_start = as_of.date() - timedelta(days=RECENT_DAYS)
    tenure_days = F.datediff(F.lit(as_of.date()), "opened_on").alias("days_known")
    master = debtors.select(
        "customer_id", "segment", tenure_days, F.lit(True).alias("is_debtor")
    )
    return merge_customer_metrics(
        master,
        _aggregate_billing_history(ledger, lookback_start),
        _aggregate_payment_history(ledger, settlements, lookback_start),
    )


def build_profile_features() -> dict[str, Column]:
    """Return features over `build_customer_profiles` columns, scaled to limit outlier influence."""
    return {
        "volume": signed_log_scale(F.col("invoices")),
        "size": signed_log_scale(ratio("billed", "invoices")),
        "unpaid_share": clamp(1 - ratio(F.zeroifnull("settled"), "billed"), 0, 1),
        "never_paid": F.col("mean_delay").isNull(),
        "delay": signed_log_scale(F.col("mean_delay") / 10),
        "recent_delay": signed_log_scale(F.coalesce("recent_delay", "mean_delay") / 10),
        "late_share": F.col("late_share"),
        "bounces": F.sqrt(ratio("bounced", F.col("invoices") + _CLEAN_INVOICES)),
        "write_offs": F.sqrt(ratio("written_off", F.col("invoices") + _CLEAN_INVOICES)),
        "years_known": signed_log_scale(F.col("days_known") / 365),
        "undated": F.col("days_known").isNull(),
    }


def with_default_probability(
    customers: DataFrame, features: Mapping[str, Column], labels: DataFrame
) -> DataFrame:
    """Add `default_probability` by fitting a logistic regression on `features` and `segment`.

    Null features are imputed as 0. Segments are one-hot encoded, with all zeros for those unseen in
    training. Unless the training data has both classes, all rows get its smoothed default rate.
    `customers` is read three times, so materialize it first.
    """
    training = customers.join(labels, "customer_id")
    # Segments are safe to collect: their cardinality doesn't grow with the number of customers.
    segment = or_unknown(F.col("segment"))
    num_examples, num_defaults, segments = training.agg(
        F.count("*"),
        F.count_if(F.col("defaulted") == 1),
        F.sort_array(F.collect_set(segment)),
    ).first()
    if num_defaults in (0, num_examples):
        return customers.withColumn(
            "default_probability", F.lit((num_defaults + 1) / (num_examples + 2))
        )
    numeric_features = F.array(
        *(F.zeroifnull(expr.cast("double")) for expr in features.values())
    )
    segment_one_hot = F.transform(
        F.lit(segments), lambda name: (name == segment).cast("double")
    )
    feature_array = F.concat(numeric_features, segment_one_hot)
    # Reduce regularization as the training set grows.
    regression = LogisticRegression(
        labelCol="defaulted", regParam=10 / num_examples, tol=1e-4
    )
    model = regression.fit(
        training.withColumn("features", array_to_vector(feature_array))
    )

    terms = F.zip_with(
        feature_array, F.lit(model.coefficients.toArray().tolist()), lambda x, w: x * w
    )
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    # Round for reproducibility: the trailing digits depend on task completion order.
    return customers.withColumn(
        "default_probability", F.round(1 / (1 + F.exp(-log_odds)), 6)
    )


def _aggregate_billing_history(ledger: DataFrame, lookback_start: date) -> DataFrame:
    amount = F.col("amount")
    recent_sale = F.when(
        (amount > 0) & (F.col("invoice_date") > lookback_start), amount
    )
    # Clamp payment terms, since a mistyped due date can be off by decades.
    payment_terms = clamp(F.datediff("due_date", "invoice_date"), 0, 365)
    by_customer = ledger_invoices(ledger).groupBy("customer_id")
    return by_customer.agg(
        F.count("*").alias("invoices"),
        total(amount).alias("billed"),
        total(recent_sale).alias("recent_sales"),
        F.sum(F.pow(recent_sale, 2)).alias("recent_sales_squared"),
        F.avg(payment_terms).alias("mean_terms"),
    )


def _aggregate_payment_history(
    ledger: DataFrame, settlements: DataFrame, lookback_start: date
) -> DataFrame:
    derived_columns = {
        "bounced": (F.col("kind") == "payment") & (F.col("amount") < 0),
        "written_off": F.col("kind") == "write_off",
        "received_on": F.when(is_receipt(), F.col("value_date")),
    }
    with_customer = settlements.filter(F.col("customer_id").isNotNull()).withColumns(
        derived_columns
    )
    deduplicated = deduplicate_by_key(
        with_customer,
        "settlement_id",
        "customer_id",
        "invoice_id",
        "amount",
        *derived_columns
    )
    due_dates = deduplicate_by_key(ledger, "invoice_id", "due_date")
    joined = lookup_join(
        deduplicated, due_dates, ["invoice_id"], keys_like=with_customer
    )
    delay = F.datediff("received_on", "due_date")
    return joined.groupBy("customer_id").agg(
        total("amount").alias("settled"),
        F.count_if("bounced").alias("bounced"),
        F.count_if("written_off").alias("written_off"),
        F.avg(delay).alias("mean_delay"),
        F.avg(F.when(F.col("received_on") > lookback_start, delay)).alias(
            "recent_delay"
        ),
        F.avg((delay > 0).cast("int")).alias("late_share"),
    )
