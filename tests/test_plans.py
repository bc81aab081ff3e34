"""Physical plan checks: where the shuffles are, what reaches the scan, and
that no row-at-a-time Python runs on the page path."""

from ledeworks.operators import pages as page_ops
from ledeworks.plans import pages as P
from ledeworks.plans import reports as R
from ledeworks.sources import records as rec


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_build_has_one_shuffle_and_no_python(spark, small):
    text = plan(P.pages(spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # Only the current-revision aggregation shuffles (the spread of a
    # single-file input may add one round-robin exchange).
    exchanges = [l for l in text.splitlines() if "Exchange" in l and "hashpartitioning" in l]
    assert len(exchanges) == 1


def test_cleaning_is_narrow(spark, small):
    latest = P._latest(spark, small)
    cleaned = page_ops.build_pages(latest.cache())
    text = plan(cleaned)
    assert "Exchange" not in text.split("InMemoryTableScan")[0]
    latest.unpersist()


def test_parse_runs_once(spark, small):
    text = plan(P.page_fields(spark, small))
    assert text.count("from_xml(") == 1


def test_scan_reads_only_needed_columns(spark, small):
    text = R.link_in_counts(spark, small)._jdf.queryExecution().toString()
    assert "ReadSchema: struct<value:string>" in text
    counts = rec.drop_null_records(spark.read.parquet(small + "/page_xml.parquet")).select("byte_offset")
    assert "PushedFilters: [IsNotNull(value)]" in counts._jdf.queryExecution().toString()
