from pyspark.sql.functions import col

from terrace.plans.corrections import upsert_with_audit
from terrace.session import temporary_settings
from tests.costs import costs_of, wide_rows
from tests.support import assert_rows_equal


def test_upsert_with_audit_shuffles_only_matched_target_rows(spark, store):
    target_table = store.table("target")
    audit_table = store.table("audit")
    extra_columns = {"record_id": col("id")}
    target_table.append(wide_rows(spark, 0, 4_000).withColumns(extra_columns))
    source_df = (
        wide_rows(spark, 0, 4_500, 50, load=1)
        .union(wide_rows(spark, 1, 4))
        .withColumns(extra_columns)
    )
    with costs_of(spark) as metrics, temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        upsert_with_audit(target_table, source_df, ["id"], audit_table)
    counts_df = audit_table.read().groupBy("change_type", "changed_columns").count()
    assert_rows_equal(
        counts_df,
        [("updated", "text,load", 80), ("inserted", None, 10), ("unchanged", None, 3)],
    )
    assert metrics.shuffled_bytes < 4_000 * 1_024 / 4
