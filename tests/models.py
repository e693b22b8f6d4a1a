"""Pure-Python reference implementations and test data generators for order-dependent operators."""

import random
from collections import Counter, defaultdict


def random_events(
    seed: int, count: int, values: list, span: int, step: int = 500
) -> list[tuple]:
    """Generate shuffled ``(key, id, ts, value)`` near the epoch, with ties, edge-case keys and skew."""
    rng = random.Random(seed)
    keys = ["hot"] * 12 + [
        None,
        None,
        None,
        "",
        " ",
        "é",
        "e\u0301",
        *map(str, range(8)),
    ]
    ids = rng.sample(range(-count, count), count)
    return [
        (rng.choice(keys), i, rng.randrange(-span, span, step), rng.choice(values))
        for i in ids
    ]


def simulate_arrival_order(
    events: list[tuple], max_delay: int, seed: int = 0
) -> list[tuple]:
    """Reorder events so that each is out of order by strictly less than ``max_delay``."""
    rng = random.Random(seed)
    return sorted(events, key=lambda event: event[2] + rng.randrange(max_delay))


def make_out_of_order_feed(seed: int, count: int, step: int = 1000) -> list[tuple]:
    """Generate ``(key, arrival number, ts)`` rows in arrival order, many of them seconds late."""
    rng = random.Random(seed)
    clock, rows = -60_000, []
    for arrival_number in range(count):
        clock += rng.choice([0, 0, 0, step, step, 3000, 7000])
        lag = rng.randrange(0, rng.choice([1, 1, 8000, 20_000, 45_000]), step)
        rows.append(
            (
                rng.choice(["hot", "hot", "hot", "a", "", None]),
                arrival_number,
                clock - lag,
            )
        )
    return rows


def group_by_key(events: list[tuple]) -> dict:
    """Map each key to its ``(ts, id, value)`` rows, sorted by timestamp and ID."""
    grouped = defaultdict(list)
    for key, event_id, ts, value in sorted(
        events, key=lambda event: (event[2], event[1])
    ):
        grouped[key].append((ts, event_id, value))
    return grouped


def window_counts(events, size, slide, offset=0):
    counts = Counter()
    for key, _, ts, _ in events:
        start = ts - (ts - offset) % slide
        while start + size > ts:
            counts[key, start, start + size] += 1
            start -= slide
    return [(*window, count) for window, count in counts.items()]


def top_n(counts, n):
    items_by_window = defaultdict(list)
    for item, start, end, count in counts:
        items_by_window[start, end].append((-count, item))
    return [
        (*window, rank, item, -negated_count)
        for window, items in items_by_window.items()
        for rank, (negated_count, item) in enumerate(sorted(items)[:n], start=1)
    ]


def early_counts(events, size, trigger_interval):
    timestamps_by_window = defaultdict(list)
    for key, _, ts, _ in events:
        timestamps_by_window[key, ts - ts % size].append(ts)
    for (key, start), timestamps in timestamps_by_window.items():
        end = start + size
        for trigger_ts in range(start, end, trigger_interval):
            if trigger_ts > min(timestamps):
                yield key, start, end, trigger_ts, sum(
                    ts <= trigger_ts for ts in timestamps
                ), False
        yield key, start, end, end - 1, len(timestamps), True


def sessions(events, gap):
    all_sessions = []
    for key, rows in group_by_key(events).items():
        key_sessions = []
        for ts, _, _ in rows:
            if key_sessions and ts <= key_sessions[-1][2]:
                key_sessions[-1] = (
                    key,
                    key_sessions[-1][1],
                    ts + gap,
                    key_sessions[-1][3] + 1,
                )
            else:
                key_sessions.append((key, ts, ts + gap, 1))
        all_sessions += key_sessions
    return all_sessions


def pattern_matches(events, pattern):
    """Yield ``(key, *ids)`` for each run of consecutive events whose values match ``pattern``."""
    for key, rows in group_by_key(events).items():
        for run in zip(*(rows[i:] for i in range(len(pattern)))):
            if [value for _, _, value in run] == pattern:
                yield key, *(event_id for _, event_id, _ in run)


def pattern_attempts(events, pattern, timeout):
    """Yield ``(first id, outcome, steps matched, decided_at)`` per completed or expired attempt."""
    for rows in group_by_key(events).values():
        for i, (start, first_id, _) in enumerate(rows):
            run = [
                row for row in rows[i : i + len(pattern)] if row[0] < start + timeout
            ]
            if [value for _, _, value in run] == pattern:
                yield first_id, "completed", len(run), run[-1][0]
            elif [value for _, _, value in run] == pattern[: len(run)]:
                yield first_id, "expired", len(run), start + timeout


def follow_ups(events, timeout, inclusive):
    """Yield ``(id, outcome, decided_at)`` for every 'create' event."""
    for rows in group_by_key(events).values():
        for (ts, event_id, event_type), next_event in zip(rows, [*rows[1:], None]):
            if event_type != "create":
                continue
            if next_event and next_event[0] - ts < timeout + inclusive:
                outcome = "completed" if next_event[2] == "pay" else "interrupted"
                yield event_id, outcome, next_event[0]
            else:
                yield event_id, "expired", ts + timeout


def state_machine_outputs(events, machine):
    for rows in group_by_key(events).values():
        state = machine.start
        for _, event_id, value in rows:
            state, output = machine.transitions.get(
                (state, value), (machine.start, None)
            )
            if output is not None:
                yield event_id, output


def reconciled(events, tolerance):
    """Yield ``(key, left id, right id, status)``. Each event's value is 0 (left) or 1 (right)."""
    for key, rows in group_by_key(events).items():
        pending = sorted((ts, side, event_id) for ts, event_id, side in rows)
        while pending:
            ts, side, event_id = pending.pop(0)
            ids = [None, None]
            ids[side] = event_id
            if not pending or pending[0][0] - ts > tolerance:
                yield key, *ids, ("left_only", "right_only")[side]
            elif pending[0][1] == side:
                yield key, *ids, "superseded"
            else:
                ids[1 - side] = pending.pop(0)[2]
                yield key, *ids, "matched"


def rise_alerts(events, hold_duration):
    for key, rows in group_by_key(events).items():
        previous = pending = None
        for ts, event_id, value in rows:
            if pending and pending[0] < ts:
                yield key, *pending
                pending = None
            if previous is not None and value < previous:
                pending = None
            elif previous is not None and value > previous and not pending:
                pending = (ts + hold_duration, event_id)
            previous = value
        if pending:
            yield key, *pending


def _summary(amounts):
    return min(amounts), max(amounts), sum(amounts), len(amounts)


def running_summaries(events):
    for rows in group_by_key(events).values():
        for position, (_, event_id, _) in enumerate(rows, start=1):
            yield event_id, *_summary([amount for _, _, amount in rows[:position]])


def running_ranks(events):
    """Yield ``(id, descending rank, ascending rank, count)`` over each key's non-null values so far."""
    for rows in group_by_key(events).values():
        history = []
        for _, event_id, value in rows:
            if value is not None:
                history.append(value)
                greater = sum(v > value for v in history)
                smaller = sum(v < value for v in history)
                yield event_id, greater + 1, smaller + 1, len(history)


def deadlines(events, period):
    """Yield ``(key, ts, deadline)`` for every event."""
    for key, rows in group_by_key(events).items():
        deadline = None
        for ts, _, _ in rows:
            if deadline is None or ts > deadline:
                deadline = ts + period
            yield key, ts, deadline


def throttled_summaries(events, period):
    rows_by_key = group_by_key(events)
    for key, deadline in {
        (key, deadline) for key, _, deadline in deadlines(events, period)
    }:
        yield key, deadline, *_summary(
            [amount for ts, _, amount in rows_by_key[key] if ts <= deadline]
        )


def with_high_water(feed):
    high_water_mark = None
    for key, arrival_number, ts in feed:
        yield key, arrival_number, ts, high_water_mark
        high_water_mark = ts if high_water_mark is None else max(high_water_mark, ts)


def window_emissions(feed, size, delay, grace):
    """Return emitted ``(key, start, end, count, kind)`` rows and the arrival numbers of dropped rows."""
    counts = Counter()
    on_time = Counter()
    emitted = []
    dropped = []
    for key, arrival_number, ts, high_water_mark in with_high_water(feed):
        window = (key, ts - ts % size, ts - ts % size + size)
        lateness = (
            -1 if high_water_mark is None else high_water_mark - delay - window[2]
        )
        if lateness >= grace:
            dropped.append((arrival_number,))
            continue
        counts[window] += 1
        if lateness < 0:
            on_time[window] += 1
        else:
            emitted.append((*window, counts[window], "late_update"))
    return emitted + [(*window, n, "on_time") for window, n in on_time.items()], dropped


def closing_sessions(feed, gap, delay):
    closed_sessions, open_sessions = [], []
    for key, _, ts, high_water_mark in with_high_water(feed):
        watermark = (
            float("-inf") if high_water_mark is None else high_water_mark - delay
        )
        closed_sessions += [
            session for session in open_sessions if session[2] <= watermark
        ]
        open_sessions = [session for session in open_sessions if session[2] > watermark]
        overlapping = [
            s for s in open_sessions if s[0] == key and s[1] <= ts + gap and ts <= s[2]
        ]
        _, starts, ends, counts = zip((key, ts, ts + gap, 1), *overlapping)
        if max(ends) > watermark:
            open_sessions = [
                session for session in open_sessions if session not in overlapping
            ]
            open_sessions.append((key, min(starts), max(ends), sum(counts)))
    return closed_sessions + open_sessions
