import json

import pytest

from clicktide.operators.changelog import to_changelog
from clicktide.sources.change_feed import decode_changes
from tests.support import assert_rows, create_dataframe

MESSAGE_SCHEMA = "message_id long, payload string"
ROW_SCHEMA = "username string"


def make_change_event(op, log_pos, row_id, before=None, after=None) -> str:
    row_images = {
        "before": {"id": row_id, "username": before} if op in "ud" else None,
        "after": None if op == "d" else {"id": row_id, "username": after},
    }
    return json.dumps({**row_images, "source": {"pos": log_pos}, "op": op, "ts_ms": 5})


@pytest.mark.parametrize("materialized", [False, True])
def test_accepts_only_well_formed_messages(spark, materialized):
    insert = make_change_event("c", 1, 7, after='Aé"')
    # These malformed payloads are synthetic.
    invalid = [
        None,
        "",
        "null",
        insert[:-1],
        f"{insert} x",
        f"{insert}}}",
        f"{insert}]",
    ]
    invalid += [
        f"[{insert}]",
        f"{insert},{insert}",
        insert * 2,
        insert.replace('"', "'"),
    ]
    invalid += [
        make_change_event("m", 1, 7),
        make_change_event("c", "1", 7),
        make_change_event("c", 1, "7"),
        make_change_event("c", 1.0, 7),
    ]
    invalid += [
        make_change_event("c", 1, 2**63),
        make_change_event("d", 1, None),
        '{"heartbeat":true}',
    ]
    invalid += [
        f'{insert}],"x":[1',
        f'{insert}],"complete":true}}',
        f'{{}}],"values":[{insert}',
    ]
    invalid += [f'{insert},{{"_seal":""}}]', f"{insert},[1"]
    messages_df = create_dataframe(
        spark, MESSAGE_SCHEMA, enumerate([f" {insert}\t", *invalid])
    )
    accepted_df, rejected_df = decode_changes(
        messages_df, ROW_SCHEMA, materialized=materialized
    )
    decoded_df = accepted_df.select(
        "op", "log_pos", "row_id", "after.username", "changed_at"
    )
    assert_rows(decoded_df, [("c", 1, 7, 'Aé"', 5)])
    assert_rows(rejected_df, enumerate(invalid, start=1))


def test_tolerates_extra_fields_and_malformed_optional_fields(spark):
    base_event = {
        "op": "u",
        "source": {"pos": 2**63 - 1},
        "after": {"id": -1},
        "extra": [{"op": "d"}],
    }
    malformed_fields = [
        {"before": {"id": "text", "username": "ann"}, "ts_ms": "5"},
        {"before": "text", "ts_ms": 5.5},
        {"before": [1], "ts_ms": 2**63 - 1},
    ]
    payloads = (json.dumps(fields | base_event) for fields in malformed_fields)
    accepted_df = decode_changes(
        create_dataframe(spark, MESSAGE_SCHEMA, enumerate(payloads)), ROW_SCHEMA
    ).accepted
    assert_rows(
        accepted_df.select("log_pos", "row_id", "before.username", "changed_at"),
        [(2**63 - 1, -1, name, None) for name in ("ann", None, None)],
    )


def test_changelog_deduplicates_changes(spark):
    payloads = [
        make_change_event("r", 0, 1, after="a"),
        make_change_event("u", 4, 1, "a", "first try"),
        make_change_event("u", 4, 1, "a", "b"),
        make_change_event("d", 9, 1, "b"),
    ]
    changes_df = decode_changes(
        create_dataframe(spark, MESSAGE_SCHEMA, enumerate(payloads)), ROW_SCHEMA
    ).accepted
    assert_rows(
        to_changelog(changes_df).select("log_pos", "change_kind", "image.username"),
        [(0, "+I", "a"), (4, "-U", "a"), (4, "+U", "b"), (9, "-D", "b")],
    )
