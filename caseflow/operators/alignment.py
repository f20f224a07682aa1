"""The cheapest edits that turn each case into a path that the intended process allows.

An edit removes one event of the case or adds one activity.  What a case costs
depends on which events are kept: between two kept ones the shortest allowed
way is added.  So the search goes over the events in order and remembers, for
each activity, the least cost of a path that has come that far and kept it last.

A case is searched in pieces of bounded length.  The piece that begins a case
has one way in; any other is solved for every activity that may have been kept
last before it, as a table of costs from each way in to each way out.  These
tables are chained per case, and then each piece is traced between the ends
that the chain chose.  A case of any length takes the memory of one piece, and
its pieces are searched side by side.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.workspace import saved

#: Events of a case that are searched together.
PIECE_EVENTS = 100_000
FAR = 1 << 29  # no way
CHANGES = "array<struct<position: long, step: int, activity: string, change: string>>"
_CHANGES = pa.list_(pa.struct([("position", pa.int64()), ("step", pa.int32()), ("activity", pa.string()), ("change", pa.string())]))


@dataclass
class Process:
    """Activities of an intended process and the shortest ways between them.

    State 0 is the begin, the last one the end, the others are ``activities``.
    ``between[b, a]`` counts the activities that must come between a and b, and
    ``before[a, b]`` is the one right before b on that way.
    """

    activities: list[str]
    between: np.ndarray
    before: np.ndarray

    @property
    def end(self) -> int:
        return len(self.activities) + 1

    @property
    def shortest(self) -> int | None:
        """Activities of the shortest allowed path; None if no path is allowed."""
        n = int(self.between[self.end, 0])
        return n if n < FAR else None

    def way(self, a: int, b: int) -> list[str]:
        """The activities to add between a and b."""
        out = []
        for _ in range(int(self.between[b, a])):
            b = int(self.before[a, b])
            out.append(self.activities[b - 1])
        return out[::-1]


def intended_process(rules: DataFrame) -> Process:
    """The process of ``rules (activity, next_activity)``, where null stands for the begin and the end.

    The distinct rules come to the driver: they describe a process that people
    drew, and the table of shortest ways has a cell for each pair of activities.
    """
    pairs = {(r[0], r[1]) for r in rules.select("activity", "next_activity").distinct().collect()}
    activities = sorted({a for pair in pairs for a in pair if a is not None})
    number = {a: i for i, a in enumerate(activities, 1)}
    end = len(activities) + 1
    follows: list[list[int]] = [[] for _ in range(end + 1)]
    for a, b in sorted(pairs, key=str):
        follows[number.get(a, 0)].append(number.get(b, end))
    between = np.full((end + 1, end + 1), FAR, np.int32)
    before = np.zeros((end + 1, end + 1), np.int32)
    for a in range(end):
        reached = deque()
        for b in follows[a]:
            between[b, a], before[a, b] = 0, a
            reached.append(b)
        while reached:
            b = reached.popleft()
            for c in follows[b]:
                if between[c, a] == FAR:
                    between[c, a], before[a, c] = between[b, a] + 1, b
                    reached.append(c)
    return Process(activities, between, before)


def _costs(process: Process, events: np.ndarray, first: bool) -> np.ndarray:
    """Least cost of the events from each way in (the begin alone for a first piece) to each activity kept last."""
    states = process.end
    cost = np.full((1 if first else states, states), FAR, np.int64)
    np.fill_diagonal(cost, 0)
    # every event counts as removed at once, so keeping one takes that back
    for a in events[events > 0].tolist():
        np.minimum(cost[:, a], (cost + process.between[a, :states]).min(axis=1) - 1, out=cost[:, a])
    return np.minimum(cost + len(events), FAR)


def _changes(process: Process, events: np.ndarray, names: list[str], position: int, way_in: int, way_out: int | None) -> list[dict]:
    """The edits of one cheapest way through a piece; without ``way_out`` the piece ends the case."""
    states = process.end
    cost = np.full(states, FAR, np.int64)
    cost[way_in] = 0
    last = np.full(states, -1, np.int64)  # the event that was kept for each state
    earlier = np.full(len(events), -1, np.int64)
    for i in np.flatnonzero(events > 0).tolist():
        a = int(events[i])
        ways = cost + process.between[a, :states]
        best = int(ways.argmin())
        if ways[best] - 1 < cost[a]:
            earlier[i], cost[a] = last[best], ways[best] - 1
            last[a] = i
    state = int((cost + process.between[process.end, :states]).argmin()) if way_out is None else way_out
    kept, i = [], int(last[state])
    while i >= 0:
        kept.append(i)
        i = int(earlier[i])
    out, at = [], way_in

    def add(a: int, b: int, where: int) -> None:
        out.extend({"position": where, "step": k, "activity": x, "change": "added"} for k, x in enumerate(process.way(a, b)))

    done = 0
    for i in [*reversed(kept), len(events)]:
        out.extend({"position": position + k, "step": 0, "activity": names[k], "change": "removed"} for k in range(done, i))
        if i < len(events):
            add(at, int(events[i]), position + i)
            at, done = int(events[i]), i + 1
    if way_out is None:
        add(at, process.end, position + len(events))
    return out


def _whole_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold whole pieces, from rows sorted by case, piece and position."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            starts = np.flatnonzero(batch.column("opens").to_numpy(zero_copy_only=False))
            if len(starts) and (starts[-1] or held):
                cut = int(starts[-1])
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = [batch.slice(cut)]
            else:
                held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _events(process: Process, table: pa.Table) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The state of each event, 0 where the process doesn't know it, and where pieces begin and end."""
    found = pc.index_in(table.column("activity"), pa.array(process.activities, pa.string()))
    states = pc.fill_null(pc.add(found, 1), 0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(table.column("opens").to_numpy())
    return states, list(zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]))


def _search(process: Process):
    """One row a piece: cost and edits where it is the whole case, else its table of costs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_pieces(batches):
            states, pieces = _events(process, table)
            names, rows = table.column("activity").to_pylist(), []
            firsts = table.take([a for a, _ in pieces]).to_pylist()
            for (a, b), head in zip(pieces, firsts):
                row = {"case_id": head["case_id"], "piece": head["piece"], "n_events": head["case_size"]}
                costs = _costs(process, states[a:b], head["seq"] == 1)
                if b - a == head["case_size"]:
                    row["cost"] = int((costs[0] + process.between[process.end, : process.end]).min())
                    row["changes"] = _changes(process, states[a:b], names[a:b], 1, 0, None)
                else:
                    row["costs"] = costs.astype(np.int32).tobytes()
                rows.append(row)
            schema = pa.schema([
                ("case_id", pa.string()), ("piece", pa.int64()), ("n_events", pa.int64()), ("cost", pa.int64()), ("changes", _CHANGES), ("costs", pa.binary()),
            ])
            yield from pa.Table.from_pylist(rows, schema).to_batches()

    return run


def _chain(process: Process):
    """For each piece of a long case, the activities kept last before it and at its end; the last piece has the cost."""

    def finish(case: str, cost: np.ndarray, came: list[np.ndarray], size: int) -> pa.RecordBatch:
        total = cost + process.between[process.end, : process.end]
        state, rows = int(total.argmin()), []
        for piece in range(len(came) - 1, -1, -1):
            last = piece == len(came) - 1
            way_in = int(came[piece][state])
            rows.append((case, piece, size, way_in, None if last else state, int(total.min()) if last else None))
            state = way_in
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["case_id", "piece", "n_events", "way_in", "way_out", "cost"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        case, cost, came, size = None, None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                table = np.frombuffer(row["costs"], np.int32).reshape(-1, process.end)
                if row["case_id"] != case:
                    if case is not None:
                        yield finish(case, cost, came, size)
                    case, cost, came, size = row["case_id"], np.zeros(1, np.int64), [], row["n_events"]
                ways = cost[:, None] + table
                came.append(ways.argmin(axis=0).astype(np.int32))
                cost = np.minimum(ways.min(axis=0), FAR)
        if case is not None:
            yield finish(case, cost, came, size)

    return run


def _trace(process: Process):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_pieces(batches):
            states, pieces = _events(process, table)
            for a, b in pieces:
                head = table.slice(a, 1).to_pylist()[0]
                names = table.column("activity").slice(a, b - a).to_pylist()
                changes = _changes(process, states[a:b], names, head["seq"], head["way_in"], head["way_out"])
                yield pa.record_batch({"case_id": pa.array([head["case_id"]]), "changes": pa.array([changes], _CHANGES)})

    return run


def align(seq_log: DataFrame, rules: DataFrame, piece_events: int = PIECE_EVENTS) -> tuple[DataFrame, DataFrame]:
    """Compare each case of ``seq_log (case_id, activity, seq, case_size)`` with the process of ``rules``.

    Returns two tables.  The first has a row per case: ``n_events``, ``cost``
    (the fewest edits) and ``fitness``, 1 less the share that the cost has of
    removing the whole case and adding the shortest allowed path.  Both are null if
    the rules allow no path.  The second has the edits of one cheapest set:
    ``position`` (of the event removed, or of the one before which an activity is
    added; one more than the last at the end), ``step`` (order of what is added
    in one place), ``activity`` and ``change``, ``removed`` or ``added``.
    """
    process = intended_process(rules)
    piece = F.expr(f"(seq - 1) div {piece_events}")
    events = saved(seq_log.select(
        "case_id", "activity", F.col("seq").cast("long").alias("seq"), F.col("case_size").cast("long").alias("case_size"),
        piece.alias("piece"), (F.pmod(F.col("seq") - 1, F.lit(piece_events)) == 0).alias("opens"),
    ), "case-events")
    if process.shortest is None:
        none = events.where("seq = 1").selectExpr("case_id", "case_size as n_events", "cast(null as long) as cost", "cast(null as double) as fitness")
        return none, events.limit(0).selectExpr("case_id", "seq as position", "0 as step", "activity", "'' as change")
    placed = ["case_id", "piece", "seq"]
    searched = saved(
        events.repartition("case_id", "piece").sortWithinPartitions(*placed)
        .mapInArrow(_search(process), f"case_id string, piece long, n_events long, cost long, changes {CHANGES}, costs binary"),
        "case-pieces",
    )
    chained = saved(
        searched.where("costs is not null").select("case_id", "piece", "n_events", "costs")
        .repartition("case_id").sortWithinPartitions("case_id", "piece")
        .mapInArrow(_chain(process), "case_id string, piece long, n_events long, way_in int, way_out int, cost long"),
        "case-ways",
    )
    long_cases = events.where(F.col("case_size") > piece_events).join(chained.select("case_id", "piece", "way_in", "way_out"), ["case_id", "piece"])
    traced = long_cases.repartition("case_id", "piece").sortWithinPartitions(*placed).mapInArrow(_trace(process), f"case_id string, changes {CHANGES}")
    costs = searched.where("costs is null").select("case_id", "n_events", "cost").unionByName(
        chained.where("cost is not null").select("case_id", "n_events", "cost")
    )
    fitness = 1 - F.col("cost") / (F.col("n_events") + process.shortest)
    edits = searched.where("costs is null").select("case_id", "changes").unionByName(traced)
    return costs.withColumn("fitness", fitness), edits.select("case_id", F.explode("changes").alias("c")).select("case_id", "c.*")
