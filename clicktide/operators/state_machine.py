"""Run a user-defined finite-state machine over the ordered events of each key.

Each event defines a state-to-state mapping, and these mappings compose, so a hot key can be
processed in parallel. The first pass computes each slice's exit state for every possible entry
state. The second runs all slices concurrently, each from its actual entry state.
"""

from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from clicktide.operators.ordered import SLICE, OrderedRows

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class StateMachine:
    """A state machine whose ``transitions`` map (state, event) to (next state, output or None).

    Any other event, including null, resets the state to ``start`` and produces no output.
    """

    start: Hashable
    transitions: Mapping[tuple[Hashable, str], tuple[Hashable, str | None]]

    @property
    def events(self) -> list[str]:
        return sorted({event for _, event in self.transitions})

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the next-state and output lookup tables, indexed by event ID and state ID.

        State 0 is the start state, and event 0 represents any unknown event.
        """
        states = [self.start]
        for (state, _), (next_state, _) in self.transitions.items():
            states += [state, next_state]
        state_ids = {state: index for index, state in enumerate(dict.fromkeys(states))}
        event_ids = {event: index for index, event in enumerate(self.events, start=1)}
        moves = np.zeros((1 + len(event_ids), len(state_ids)), np.int32)
        outputs = np.full(moves.shape, None, object)
        for (state, event), (next_state, output) in self.transitions.items():
            moves[event_ids[event], state_ids[state]] = state_ids[next_state]
            outputs[event_ids[event], state_ids[state]] = output
        return moves, outputs


def run_state_machine(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    event_col: str,
    machine: StateMachine,
) -> DataFrame:
    """Add the ``output`` and resulting ``state_no`` of the transition for each row's event."""
    moves, outputs = machine.tables()
    columns = events.columns
    known_events = F.array(*map(F.lit, machine.events)).cast("array<string>")
    event_id = F.coalesce(F.array_position(known_events, F.col(event_col)), F.lit(0))
    ordered = OrderedRows.of(events, keys, order)
    helper_cols = {
        "_event": event_id,
        "_first": F.row_number().over(ordered.window) == 1,
        "_resumes": ordered.resumes,
    }

    def annotate_and_sort(df: DataFrame) -> DataFrame:
        return df.withColumns(helper_cols).sortWithinPartitions(
            *keys, SLICE, *ordered.order
        )

    continuing_rows = annotate_and_sort(
        ordered.sliced.filter(ordered.continues)
    ).select(SLICE, *helper_cols)
    entry_states = (
        _entry_states(continuing_rows, moves)
        if ordered.is_split
        else np.zeros(1, np.int32)
    )
    output_fields = [
        StructField("output", StringType()),
        StructField("state_no", IntegerType()),
    ]
    schema = StructType([*events.select(columns).schema, *output_fields])
    process_partition = partial(
        _apply_transitions, moves, outputs, entry_states, columns
    )
    return annotate_and_sort(ordered.sliced).mapInArrow(process_partition, schema)


def _entry_states(continuing_rows: DataFrame, moves: np.ndarray) -> np.ndarray:
    """Return, per slice, the entry state of the key that continues from the previous slice."""
    schema = "slice int, resumes boolean, exits array<int>"
    # Safe to collect: there is one row per slice boundary, and the number of slices is bounded.
    slice_transitions = sorted(
        continuing_rows.mapInArrow(
            partial(_compute_slice_transitions, moves), schema
        ).collect()
    )
    entry_states = np.zeros(len(slice_transitions) + 1, np.int32)
    for slice_id, resumes, exit_states in slice_transitions:
        entry_states[slice_id + 1] = exit_states[
            entry_states[slice_id] if resumes else 0
        ]
    return entry_states


def _compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Compose each row's state map with all preceding maps in place, using a doubling scan."""
    stride = 1
    while (
        stride < len(state_maps)
        and (state_maps[stride:] != state_maps[stride:, :1]).any()
    ):
        state_maps[stride:] = np.take_along_axis(
            state_maps[stride:], state_maps[:-stride], axis=1
        )
        stride *= 2
    return state_maps


def _compute_slice_transitions(moves: np.ndarray, batches: Batches) -> Batches:
    """Map every entry state to its exit state for the one key that continues past each slice."""
    resumes: dict[int, bool] = {}
    exit_states: dict[int, np.ndarray] = {}
    for batch in batches:
        slice_ids, offsets = np.unique(batch[SLICE].to_numpy(), return_index=True)
        events_by_slice = np.split(batch["_event"].to_numpy(), offsets[1:])
        for slice_id, offset, event_ids in zip(
            slice_ids.tolist(), offsets, events_by_slice
        ):
            resumes.setdefault(slice_id, batch["_resumes"][offset].as_py())
            prior_state_map = exit_states.get(slice_id, np.arange(moves.shape[1]))
            exit_states[slice_id] = _compose_prefixes(moves[event_ids])[-1][
                prior_state_map
            ]
    yield pa.record_batch(
        {
            "slice": pa.array(exit_states, pa.int32()),
            "resumes": pa.array(resumes.values(), pa.bool_()),
            "exits": pa.array(exit_states.values(), pa.list_(pa.int32())),
        }
    )


def _apply_transitions(
    moves: np.ndarray,
    outputs: np.ndarray,
    entries: np.ndarray,
    columns: Sequence[str],
    batches: Batches,
) -> Batches:
    last_state = 0
    for batch in batches:
        event_ids = batch["_event"].to_numpy()
        is_first = np.asarray(batch["_first"])
        slice_entry_states = np.where(
            np.asarray(batch["_resumes"]), entries[batch[SLICE].to_numpy()], 0
        )
        initial_states = np.where(is_first, slice_entry_states, last_state)
        is_segment_start = is_first | (np.arange(len(is_first)) == 0)
        state_maps = moves[event_ids]
        state_maps[is_segment_start] = moves[
            event_ids[is_segment_start], initial_states[is_segment_start]
        ][:, None]
        next_states = _compose_prefixes(state_maps)[:, 0]
        last_state = next_states[-1]
        output = pa.array(
            outputs[
                event_ids,
                np.where(is_segment_start, initial_states, np.roll(next_states, 1)),
            ],
            pa.string(),
        )
        output_batch = batch.select(columns).append_column("output", output)
        yield output_batch.append_column("state_no", pa.array(next_states))
