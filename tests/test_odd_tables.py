"""The dirty copy of the tables: nulls, rows landed twice, repeated keys."""

import os

from pyspark.sql import functions as F

from acctflow.plans import operations as ops
from acctflow.plans import reference_sql as ref
from acctflow.testing import compare_frames, duckdb_result


def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_features_match_reference_sql(spark, data_dir):
    folder = odd(data_dir)
    got = ops.enrich_operations(spark, folder).toPandas()
    assert compare_frames(got, duckdb_result(ref.ENRICH_OPERATIONS_SQL, folder)) == []


def test_every_message_is_accepted_or_quarantined_once(spark, data_dir):
    folder = odd(data_dir)
    total = ops.op_messages(spark, folder).count()
    accepted = ops.decode_operations(spark, folder)
    rejected = ops.validate_payloads(spark, folder)
    assert accepted.count() + rejected.count() == total
    assert accepted.select("partition", "offset").distinct().count() == accepted.count()


def test_tables_keyed_by_id_hold_one_row_per_id(spark, data_dir):
    folder = odd(data_dir)
    table = ops.write_enriched_table(spark, folder)
    with_id = table.filter(F.col("id").isNotNull())
    assert with_id.count() == with_id.select("id").distinct().count()
    assert table.filter(F.col("id").isNull()).count() == \
        ops.accepted(spark, folder).filter(F.col("id").isNull()).count()
