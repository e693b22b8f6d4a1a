from statistics import median

import pyarrow.compute as pc

from clicktide.operators.sql_functions import (
    register_aggregate,
    register_table_functions,
)
from clicktide.streaming.jobs import append_to_files
from clicktide.streaming.sql import query_views
from tests import models
from tests.support import (
    FileStreamInput,
    assert_rows,
    create_dataframe,
    use_small_arrow_batches,
)

TEXTS = [(1, "a b"), (1, "a b"), (2, ""), (3, None)]
WORDS = [(1, 0, "a"), (1, 1, "b")] * 2


def _register_words_udtf(spark):
    register_table_functions(
        spark, "words", lambda text: enumerate((text or "").split()), "n int, w string"
    )


def test_only_outer_udtf_keeps_rows_with_no_output(spark):
    _register_words_udtf(spark)
    views = {"texts": create_dataframe(spark, "id long, text string", TEXTS)}
    for name, null_padded_rows in (
        ("words", []),
        ("words_outer", [(2, None, None), (3, None, None)]),
    ):
        statement = f"SELECT id, n, w FROM texts, LATERAL {name}(text)"
        assert_rows(query_views(spark, statement, views), WORDS + null_padded_rows)


def test_udtf_supports_streaming_input(spark, tmp_path, target):
    _register_words_udtf(spark)
    texts = FileStreamInput(spark, tmp_path / "texts", "id long, text string")
    statement = "SELECT id, n, w FROM live_texts, LATERAL words(text)"
    job = append_to_files(
        query_views(spark, statement, {"live_texts": texts.stream}), target
    )
    texts.feed(job, TEXTS)
    assert_rows(job.read(), WORDS)


def test_udaf_receives_all_values_per_key_and_window_in_one_call(spark):
    def median_product(left, right):
        return float(median(pc.multiply(left, right).to_pylist()))

    register_aggregate(spark, "middle_product", median_product, "double")
    events = models.random_events(5, 600, [-2, 1, 7], span=10_000)
    groups = {}
    for key, event_id, ts, value in events:
        groups.setdefault((key, ts - ts % 5000), []).append(event_id * value)
    df = create_dataframe(
        spark, "key string, id long, ts timestamp, value int", events
    ).repartition(5)
    statement = """SELECT key, window.start, middle_product(id, value)
                   FROM measures GROUP BY key, window(ts, '5 seconds')"""
    with use_small_arrow_batches(spark):
        result = query_views(spark, statement, {"measures": df})
        assert_rows(
            result, [(*group, median(products)) for group, products in groups.items()]
        )
