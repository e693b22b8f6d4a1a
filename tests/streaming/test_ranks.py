from clicktide.streaming import ranks
from tests import models
from tests.operators.test_running_ranks import edge_case_values
from tests.support import (
    assert_rows,
    delete_last_checkpoint_commit,
    read_state_store,
    collect_tuples,
)


def test_ranks_rows_on_arrival_and_merges_sorted_runs(inbox, target, monkeypatch):
    monkeypatch.setattr(ranks, "MAX_RUNS", 2)
    events = models.random_events(42, 800, edge_case_values(32), span=50_000)
    events.sort(key=lambda event: (event[2], event[1]))
    source = inbox("key string, id long, ts timestamp, value int")
    job = ranks.running_ranks_live(
        source.stream, ["key"], ["ts", "id"], "value", target
    )
    for batch_end in range(200, 801, 200):
        source.feed(job, events[batch_end - 200 : batch_end])
        ranked_df = job.read().select("id", "rank_desc", "rank_asc", "cnt")
        assert_rows(ranked_df, models.running_ranks(events[:batch_end]))
        if batch_end == 400:
            delete_last_checkpoint_commit(target)

    runs_df = read_state_store(job, "runs").select("key.key", "list_element.item.*")
    assert (
        max(count for _, count in collect_tuples(runs_df.groupBy("key").count())) == 2
    )
    assert all(nodes == sorted(set(nodes)) for _, nodes, _ in collect_tuples(runs_df))
    level_count = 2
    non_null_count = sum(value is not None for *_, value in events)
    assert (
        sum(sum(counts) for _, _, counts in collect_tuples(runs_df))
        == level_count * non_null_count
    )
