"""Form intake as batch jobs over tables of submissions.

Two forms: a contact form and a vehicle-sale form. Each post is validated with
ordered rules (the first broken rule is the reason), accepted posts are
appended with identity keys, and sale posts are priced and matched to known
buyers. Identity keys come from distributed numbering in submission order, so
they do not depend on how the submissions are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import first_match, is_blank, is_email, is_empty, null_if_empty
from stratum.operators.joins import lookup_natural_key
from stratum.operators.numbering import number_rows
from stratum.session import checkpoint_root
from stratum.sources import read_table, scan_csv, write_append

# Reasons, in rule order, for the contact form.
CONTACT_RULES_TEXT = [
    "Full Name is required",
    "Email is required",
    "Please enter a valid email",
    "Message is required",
]
# Reasons, in rule order, for the vehicle-sale form.
SALE_RULES_TEXT = [
    "First Name is required",
    "Last Name is required",
    "Date of Birth is required",
    "Date of Birth is invalid",
    "Suburb is required",
    "State is required",
    "Product Model is required",
    "Color is required",
    "Base Price must be greater than 0",
]
# Goods and services tax rate applied to the purchase amount.
GST_RATE = "0.10"
BUYER_KEY = ["CustomerName", "CustomerLastName", "DOB"]


def first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose failure condition holds, else NULL."""
    return first_match(rules, None).cast("string")


def judged(df: DataFrame, reason: Column) -> DataFrame:
    """Add ``reason`` (first broken rule, NULL when none) and ``accepted``."""
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


# ---------------------------------------------------------------- contact form


def contact_reason() -> Column:
    """First broken contact-form rule: name, e-mail present, e-mail well formed, message."""
    return first_failure(
        [
            (is_blank("full_name"), CONTACT_RULES_TEXT[0]),
            (is_blank("email"), CONTACT_RULES_TEXT[1]),
            (~is_email("email"), CONTACT_RULES_TEXT[2]),
            (is_blank("message"), CONTACT_RULES_TEXT[3]),
        ]
    )


def contact_validate(submissions: DataFrame) -> DataFrame:
    """Accepted flag and reason per contact post."""
    return judged(submissions, contact_reason()).select("submission_id", "accepted", "reason")


def contact_rows(submissions: DataFrame, largest_id: int = 0) -> DataFrame:
    """Accepted posts as contact rows: ids continue after ``largest_id`` in submission order."""
    accepted = judged(submissions, contact_reason()).where(F.col("accepted"))
    numbered = number_rows(accepted, [F.col("submission_id")], name="id", start=largest_id)
    return numbered.select(
        "id",
        "full_name",
        "email",
        null_if_empty("mobile").alias("mobile"),
        "message",
        F.col("submitted_at").alias("created_at"),
        "submission_id",
    )


CONTACTS_DDL = """CREATE TABLE IF NOT EXISTS {table} (
  id BIGINT, full_name STRING NOT NULL, email STRING NOT NULL, mobile STRING, message STRING NOT NULL,
  created_at TIMESTAMP_NTZ DEFAULT CAST(current_timestamp() AS TIMESTAMP_NTZ), submission_id BIGINT
) USING parquet LOCATION '{path}'"""


def run_contact_intake(spark: SparkSession, submissions: DataFrame, warehouse: str, table: str | None = None) -> DataFrame:
    """Append accepted posts to the contacts table and rejected ones, with reason, to
    the rejects table; returns the rows appended by this run."""
    base = warehouse.rstrip("/")
    contacts_path = f"{base}/contacts"
    if table:
        spark.sql(CONTACTS_DDL.format(table=table, path=contacts_path))
    largest = _largest(spark, contacts_path, "id")
    rows = contact_rows(submissions, largest)
    write_append(rows, contacts_path)
    rejected = judged(submissions, contact_reason()).where(~F.col("accepted"))
    write_append(rejected.select("submission_id", "reason", "submitted_at"), f"{base}/contact_rejects")
    return spark.read.parquet(contacts_path).where(F.col("id") > F.lit(largest))


CONTACT_COLUMNS = ["submission_id", "full_name", "email", "mobile", "message", "submitted_at"]


def import_contact_csv(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Import contact leads from a folder of CSV exports; returns every record with its status.

    Good records are judged as contact posts are: accepted ones are appended to the contacts table, rejected ones
    with their reason to ``contact_rejects``. Damaged records go to ``contact_damaged`` with their raw text.
    """
    base = warehouse.rstrip("/")
    records = scan_csv(spark, folder, CONTACT_COLUMNS).withColumns(
        {"submission_id": F.col("submission_id").try_cast("long"), "submitted_at": F.col("submitted_at").try_cast("timestamp_ntz")}
    )
    checkpoint_root(spark)
    records = records.checkpoint()  # the files are parsed once, and the result can be counted without reading a field
    whole = records.where(F.col("_damaged").isNull()).drop("_damaged")
    run_contact_intake(spark, whole, base)
    broken = records.where(F.col("_damaged").isNotNull()).select("submission_id", F.col("_damaged").alias("raw_text"))
    write_append(broken, f"{base}/contact_damaged")
    status = F.when(F.col("accepted"), "accepted").otherwise("rejected")
    told = judged(whole, contact_reason()).select("submission_id", status.alias("status"), "reason", *CONTACT_COLUMNS[1:])
    return told.unionByName(broken.select("submission_id", F.lit("malformed").alias("status")), allowMissingColumns=True)


def _largest(spark: SparkSession, path: str, col: str) -> int:
    """Largest existing identity value of a table folder (0 when it has no rows)."""
    try:
        value = spark.read.parquet(path).agg(F.max(col)).first()[0]
    except Exception as exc:  # an absent folder means an empty table
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        value = None
    return int(value or 0)


# ---------------------------------------------------------------- vehicle-sale form

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def sale_reason() -> Column:
    """First broken sale-form rule: names, birth date present and a real yyyy-MM-dd date, suburb, state, model, colour, positive base price."""
    dob = F.col("DOB")
    real_date = dob.rlike(ISO_DATE) & dob.try_cast("date").isNotNull()
    price = F.col("BasePrice")
    return first_failure(
        [
            (is_blank("CustomerName"), SALE_RULES_TEXT[0]),
            (is_blank("CustomerLastName"), SALE_RULES_TEXT[1]),
            (is_empty("DOB"), SALE_RULES_TEXT[2]),
            (~F.coalesce(real_date, F.lit(False)), SALE_RULES_TEXT[3]),
            (is_blank("Suburb"), SALE_RULES_TEXT[4]),
            (is_empty("State"), SALE_RULES_TEXT[5]),
            (is_empty("ProductModel"), SALE_RULES_TEXT[6]),
            (is_empty("Color"), SALE_RULES_TEXT[7]),
            (price.isNull() | ~(price > 0), SALE_RULES_TEXT[8]),
        ]
    )


def sale_validate(submissions: DataFrame) -> DataFrame:
    """Accepted flag and reason per sale post."""
    return judged(submissions, sale_reason()).select("submission_id", "accepted", "reason")


def accepted_sales(submissions: DataFrame) -> DataFrame:
    """Sale posts that break no rule."""
    return judged(submissions, sale_reason()).where(F.col("accepted")).drop("accepted", "reason")


def priced(sales: DataFrame) -> DataFrame:
    """Purchase amount, tax (half up to cents) and total, computed in decimal."""
    base = F.col("BasePrice").cast("decimal(18,2)")
    options = F.coalesce(F.col("OptionsPrice"), F.lit(0.0)).cast("decimal(18,2)")
    purchase = base + options
    gst = F.round(purchase * F.lit(GST_RATE).cast("decimal(3,2)"), 2)
    return sales.withColumns(
        {
            "_base": base,
            "_options": options,
            "_purchase": purchase,
            "_gst": gst,
            "_total": purchase + gst,
        }
    )


def sale_tax(submissions: DataFrame) -> DataFrame:
    """Accepted sales and their tax by month, state and model, with subtotals, for the tax return.

    ``level`` is the number of columns a row is grouped by: 3 for single models down to 0 for the grand total. A sale
    without a real purchase date counts in the month in which it was posted. Tax is rounded per sale, before summing.
    """
    given = F.col("DatePurchase")
    bought = F.coalesce(F.when(given.rlike(ISO_DATE), given.try_cast("date")), F.to_date("submitted_at"))
    sales = priced(accepted_sales(submissions)).select(
        F.trunc(bought, "month").alias("month"), F.col("State").alias("state"), F.col("ProductModel").alias("product_model"), "_purchase", "_gst", "_total"
    )
    grouped = ["month", "state", "product_model"]
    left_out = sum((F.grouping(name).cast("int") for name in grouped), F.lit(0))
    totals = sales.rollup(*grouped).agg(
        (F.lit(3) - left_out).alias("level"),
        F.count(F.lit(1)).alias("sales"),
        F.sum("_purchase").cast("decimal(20,2)").alias("purchase_amount"),
        F.sum("_gst").cast("decimal(20,2)").alias("gst_amount"),
        F.sum("_total").cast("decimal(20,2)").alias("total_purchase"),
    )
    return totals.select("level", *grouped, "sales", "purchase_amount", "gst_amount", "total_purchase")


def sale_pricing(submissions: DataFrame) -> DataFrame:
    """Purchase amount, tax and total per accepted sale, as doubles from exact decimals."""
    return priced(accepted_sales(submissions)).select(
        "submission_id",
        F.col("_base").cast("double").alias("BasePrice"),
        F.col("_options").cast("double").alias("OptionsPrice"),
        F.col("_purchase").cast("double").alias("PurchaseAmount"),
        F.col("_gst").cast("double").alias("GSTAmount"),
        F.col("_total").cast("double").alias("TotalPurchase"),
    )


def match_buyers(sales: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach ``customer_id`` and ``customer_status`` to accepted sales.

    A key (first name, last name, birth date; exact) found in the registry takes
    its lowest id. Other keys are new buyers: one id each, after the largest
    registry id, in order of the key's first submission; that first submission
    is ``new`` and later ones ``existing``.
    """
    keyed = sales.withColumn("DOB", F.col("DOB").try_cast("date"))
    matched = lookup_natural_key(keyed, registry, BUYER_KEY, "CustomerID", "_known_id")
    unknown = matched.where(F.col("_known_id").isNull())
    firsts = unknown.groupBy(*BUYER_KEY).agg(F.min("submission_id").alias("_first_sub"))
    largest = registry.agg(F.max("CustomerID")).first()[0] or 0
    new_ids = number_rows(firsts, [F.col("_first_sub")], name="_new_id", start=int(largest))
    out = matched.join(new_ids, on=BUYER_KEY, how="left")
    return out.withColumns(
        {
            "customer_id": F.coalesce(F.col("_known_id"), F.col("_new_id")).cast("long"),
            "customer_status": F.when(
                F.col("_known_id").isNull() & (F.col("submission_id") == F.col("_first_sub")), F.lit("new")
            ).otherwise(F.lit("existing")),
        }
    )


def sale_match_customers(submissions: DataFrame, registry: DataFrame) -> DataFrame:
    """Buyer id and new/existing status per accepted sale."""
    return match_buyers(accepted_sales(submissions), registry).select("submission_id", "customer_id", "customer_status")


def sale_receipts(submissions: DataFrame, registry: DataFrame, largest_sales_id: int = 0) -> DataFrame:
    """Validated, priced and matched sales with their new ``sales_id``."""
    matched = match_buyers(priced(accepted_sales(submissions)), registry)
    return number_rows(matched, [F.col("submission_id")], name="sales_id", start=largest_sales_id)


def receipts_view(receipts: DataFrame) -> DataFrame:
    """The receipt returned for each recorded sale."""
    return receipts.select(
        "submission_id",
        "customer_id",
        "customer_status",
        "sales_id",
        F.concat(F.col("CustomerName"), F.lit(" "), F.col("CustomerLastName")).alias("customer_name"),
        F.col("ProductModel").alias("product_model"),
        F.col("_total").cast("double").alias("total_purchase"),
    )


def new_buyers(receipts: DataFrame) -> DataFrame:
    """One registry row per new buyer, from the buyer's first submission."""
    return receipts.where(F.col("customer_status") == "new").select(
        F.col("customer_id").alias("CustomerID"), "CustomerName", "CustomerLastName", "DOB", "Suburb", "State"
    )


def sale_rows(receipts: DataFrame) -> DataFrame:
    """Rows for the sales table: defaults filled (delivery status 'Ordered', purchase date from the post time) and computed prices."""
    return receipts.select(
        F.col("sales_id").alias("SalesID"),
        F.col("customer_id").alias("CustomerID"),
        "ProductModel",
        "Color",
        F.coalesce(F.col("DatePurchase").try_cast("date"), F.to_date("submitted_at")).alias("DatePurchase"),
        "SalesPersonID",
        "PaymentMethod",
        F.coalesce(F.col("DeliveryStatus"), F.lit("Ordered")).alias("DeliveryStatus"),
        "ProductDescription",
        F.col("_base").cast("double").alias("BasePrice"),
        F.col("_options").cast("double").alias("OptionsPrice"),
        F.col("_purchase").cast("double").alias("PurchaseAmount"),
        F.col("_gst").cast("double").alias("GSTAmount"),
        F.col("_total").cast("double").alias("TotalPurchase"),
        "submission_id",
    )


def run_sale_intake(spark: SparkSession, submissions: DataFrame, registry: DataFrame, warehouse: str) -> DataFrame:
    """Append new buyers and sales, log rejected posts; returns the receipts."""
    base = warehouse.rstrip("/")
    sales_path = f"{base}/sales"
    customers_path = f"{base}/customers"
    known = registry
    if _largest(spark, customers_path, "CustomerID"):
        # buyers added by earlier runs are known buyers from now on
        known = registry.unionByName(spark.read.parquet(customers_path).select(*registry.columns))
    receipts = sale_receipts(submissions, known, _largest(spark, sales_path, "SalesID"))
    receipts = receipts.checkpoint(eager=True)
    write_append(new_buyers(receipts), customers_path)
    write_append(sale_rows(receipts), sales_path)
    rejected = judged(submissions, sale_reason()).where(~F.col("accepted"))
    write_append(rejected.select("submission_id", "reason", "submitted_at"), f"{base}/sale_rejects")
    return receipts_view(receipts)


# ---------------------------------------------------------------- entry points (spark, data_dir)


def contact_validate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_validate(read_table(spark, data_dir, "contact_submissions"))


def contact_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from stratum.session import new_work_dir

    work = new_work_dir(spark, "contacts")
    table = "contacts_" + work.rstrip("/").rsplit("-", 1)[-1]
    return run_contact_intake(spark, read_table(spark, data_dir, "contact_submissions"), work, table=table)


def sale_validate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_validate(read_table(spark, data_dir, "sale_submissions"))


def sale_pricing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_pricing(read_table(spark, data_dir, "sale_submissions"))


def sale_tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_tax(read_table(spark, data_dir, "sale_submissions"))


def sale_match_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_match_customers(read_table(spark, data_dir, "sale_submissions"), read_table(spark, data_dir, "buyer_registry"))


def sale_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from stratum.session import new_work_dir

    return run_sale_intake(
        spark,
        read_table(spark, data_dir, "sale_submissions"),
        read_table(spark, data_dir, "buyer_registry"),
        new_work_dir(spark, "sales"),
    )
