"""How likely an unpaid invoice is to be paid late."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwatch.operators.model import PAID, UNPAID

# A payment term's late share counts like this many invoices of the overall share more.
PRIOR_ROWS = 20


def late_payment_prediction(invoices: DataFrame, learn_before: _dt.date, test_before: _dt.date) -> DataFrame:
    """Unpaid invoices, and paid ones to judge by, each with the probability of payment after the due date.

    The probability is the late share among past invoices with as many days from
    invoice to due date, drawn towards the overall share where these are few. Only
    invoices dated and paid before ``learn_before`` are learnt from. Those dated from
    then until before ``test_before`` and paid since form the row set ``test``, with
    what happened in ``was_late``; unpaid ones form ``open``. Rows without an invoice
    date or due date are left out. With nothing to learn from, it is one half.
    """
    dated = invoices.where("invoice_date IS NOT NULL AND due_date IS NOT NULL").withColumn("term", F.datediff("due_date", "invoice_date"))
    known = (F.col("payment_status") == PAID) & F.col("payment_date").isNotNull()
    late = F.col("payment_date") > F.col("due_date")
    start = F.lit(learn_before)
    terms = dated.where(known & (F.col("invoice_date") < start) & (F.col("payment_date") < start)) \
        .groupBy("term").agg(F.count_if(late).alias("late"), F.count(F.lit(1)).alias("n"))
    overall = terms.agg(F.coalesce(F.sum("late") / F.sum("n"), F.lit(0.5)).alias("share"))
    tested = known & (F.col("invoice_date") >= start) & (F.col("invoice_date") < F.lit(test_before))
    row_set = F.when(F.col("payment_status") == UNPAID, "open").when(tested, "test")
    # ``overall`` is one row.
    rows = dated.withColumn("row_set", row_set).where("row_set IS NOT NULL").join(terms, "term", "left").crossJoin(F.broadcast(overall))
    n, hits = F.coalesce("n", F.lit(0)), F.coalesce("late", F.lit(0))
    return rows.select(
        "row_set", "invoice_number", "po_number", "vendor_id", "invoice_amount", "invoice_date", "due_date",
        F.when(F.col("row_set") == "test", late).alias("was_late"),
        ((hits + F.lit(PRIOR_ROWS) * F.col("share")) / (n + F.lit(PRIOR_ROWS))).alias("late_probability"))
