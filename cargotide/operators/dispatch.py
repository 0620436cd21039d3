"""Giving free trucks to waiting tasks at fixed ticks of event time.

Whether a truck is free at a tick depends on all decisions before it, so one sweep goes through the ticks of each road
network in order. It is kept small: statuses and positions are first reduced, in parallel, to the moments at which a
truck starts or stops being on offer in a city, and tasks to their number per city and tick. The sweep streams through
these, remembers only the present offers and queues, and names each served task by its place in its city's line.

A task has to sort the changes that it sweeps, so a long backlog is swept in legs of consecutive ticks. Each leg hands
its roads, offers, reservations and queues on to the next, as the changes that restore them.
"""

import heapq
import sys
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargotide.operators.components import compute_star_forest
from cargotide.operators.joins import look_up
from cargotide.operators.rows import union_all
from cargotide.sources.workspace import materialize, materialize_partitions

# Of one network. A leg ends only between two ticks, so it may be longer by the changes of its last tick.
CHANGES_PER_LEG = 1 << 19

# Within a tick, changes are taken in this order. Bookings only come out of a sweep.
_ROAD, _RESERVED, _WITHDRAWN, _OFFERED, _REQUESTED, _BOOKED = range(6)
_CHANGE_SCHEMA = (
    "network string, kind int, tick_ms bigint, city string, place bigint, truck_id string, spell bigint,"
    " from_city string, distance_km double, tasks bigint, expires_ms bigint"
)
_MIN_TICK_MS = -(1 << 62)

# Tasks get this module's code with the job, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def book_trucks(
    roads: DataFrame,
    offers: DataFrame,
    lines: DataFrame,
    reservations: DataFrame,
    until_ms: int,
    reservation_ms: int,
) -> DataFrame:
    """The truck for each served ``city, place``, decided at the ticks up to ``until_ms``.

    Besides the ``network`` that they belong to, the inputs have these columns:

    - ``roads``: ``from_city, city, distance_km``, from each city to itself too
    - ``offers``: ``tick_ms, truck_id, spell, city`` and a ``step`` of +1 or -1; a new spell follows each busy report
    - ``lines``: ``tick_ms, city``, the first ``place`` and the number of ``tasks`` that join the line, and their
      last tick ``expires_ms``
    - ``reservations`` from earlier ticks: ``truck_id, spell, expires_ms``

    At each tick the tasks that have waited longest choose first, and each takes the nearest free truck. That truck is
    reserved for the rest of its spell, or for ``reservation_ms`` at most.
    """
    changes = union_all(
        [
            roads.withColumn("kind", F.lit(_ROAD)),
            reservations.withColumn("kind", F.lit(_RESERVED)),
            offers.withColumn(
                "kind", F.when(F.col("step") > 0, _OFFERED).otherwise(_WITHDRAWN)
            ).drop("step"),
            lines.withColumn("kind", F.lit(_REQUESTED)),
        ]
    ).fillna(
        {"tick_ms": _MIN_TICK_MS, "spell": 0, "place": 0, "tasks": 0, "expires_ms": 0}
    )
    due = materialize(changes.where(F.col("tick_ms") <= until_ms))
    joined = _merge_networks_sharing_trucks(due)
    *earlier, last = (
        _split_into_batches(joined) if due.count() > CHANGES_PER_LEG else [joined]
    )
    swept, handed_on = [], []
    for leg in earlier:
        swept.append(materialize(_swept(union_all([leg, *handed_on]), reservation_ms)))
        handed_on = [swept[-1].where(F.col("kind") != _BOOKED)]
    swept.append(_swept(union_all([last, *handed_on]), reservation_ms, until_ms))
    bookings = (
        union_all(swept)
        .where(F.col("kind") == _BOOKED)
        .withColumnRenamed("tick_ms", "decided_ms")
    )
    return bookings.select(
        "city", "place", "decided_ms", "truck_id", "spell", "from_city", "distance_km"
    )


def _split_into_batches(changes: DataFrame) -> list[DataFrame]:
    """The first ``CHANGES_PER_LEG`` changes of every network, then the next, and so on, in whole ticks."""
    before = F.sum("count").over(
        Window.partitionBy("network").orderBy("tick_ms")
    ) - F.col("count")
    ticks = changes.groupBy("network", "tick_ms").count()
    legs = ticks.select(
        "network", "tick_ms", F.floor(before / CHANGES_PER_LEG).alias("leg")
    )
    return materialize_partitions(changes.join(legs, ["network", "tick_ms"]), "leg")


def _swept(
    changes: DataFrame, reservation_ms: int, until_ms: int | None = None
) -> DataFrame:
    """The bookings of one leg. The last leg goes on to ``until_ms``; the others also give what they hand on."""

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(batch.itertuples(index=False) for batch in batches)
        for network, own in groupby(rows, attrgetter("network")):
            results = _NetworkState(reservation_ms).sweep(own, until_ms)
            while some := list(islice(results, 10_000)):
                yield pd.DataFrame(some).assign(network=network)

    in_order = changes.repartition("network").sortWithinPartitions(
        "network", "tick_ms", "kind", "place"
    )
    return in_order.mapInPandas(sweep, _CHANGE_SCHEMA)


def _merge_networks_sharing_trucks(changes: DataFrame) -> DataFrame:
    """Networks between which a truck passes within one spell are swept as one, so that it cannot be booked in both."""
    seen = (
        changes.where(F.isnotnull("truck_id"))
        .select("truck_id", "spell", "network")
        .distinct()
    )
    first = (
        F.min("network").over(Window.partitionBy("truck_id", "spell")).alias("first")
    )
    crossings = seen.select("network", first).where("network <> first")
    if crossings.isEmpty():
        return changes
    joined = look_up(
        changes,
        compute_star_forest(crossings).toDF("network", "joined"),
        ["network"],
        salt_by="tick_ms",
    )
    return joined.withColumn("network", F.coalesce("joined", "network"))


class _Change(NamedTuple):
    kind: int
    tick_ms: int = _MIN_TICK_MS
    city: str | None = None
    place: int = 0
    truck_id: str | None = None
    spell: int = 0
    from_city: str | None = None
    distance_km: float = 0.0
    tasks: int = 0
    expires_ms: int = 0


class _NetworkState:
    def __init__(self, reservation_ms: int) -> None:
        self._reservation_ms = reservation_ms
        self._sources: dict[str, list[tuple[float, str]]] = defaultdict(list)
        self._offers: dict[str, tuple[str, int]] = {}
        self._reserved: set[tuple[str, int]] = set()
        self._releases: list[tuple[int, str, int]] = []
        # Heaps of trucks that may be free in each city. Outdated entries go when they reach the top, or pile up.
        self._standing: dict[str, list[str]] = defaultdict(list)
        self._lines: dict[str, deque] = defaultdict(deque)

    def sweep(
        self, changes: Iterable[tuple], until_ms: int | None
    ) -> Iterator[_Change]:
        for tick_ms, simultaneous in groupby(changes, attrgetter("tick_ms")):
            yield from self._release_before(tick_ms)
            for change in simultaneous:
                self._apply(change)
            yield from self._dispatch(tick_ms)
        yield from (
            self._handed_on()
            if until_ms is None
            else self._release_before(until_ms + 1)
        )

    def _handed_on(self) -> Iterator[_Change]:
        """No waiting task has a free truck in reach after a tick, so restoring this state books nothing."""
        for city, sources in self._sources.items():
            for distance_km, source in sources:
                yield _Change(
                    _ROAD, city=city, from_city=source, distance_km=distance_km
                )
        for expires_ms, truck, spell in self._releases:
            yield _Change(_RESERVED, truck_id=truck, spell=spell, expires_ms=expires_ms)
        for truck, (city, spell) in self._offers.items():
            yield _Change(_OFFERED, city=city, truck_id=truck, spell=spell)
        for city, line in self._lines.items():
            for expires_ms, place, end in line:
                yield _Change(
                    _REQUESTED,
                    city=city,
                    place=place,
                    tasks=end - place,
                    expires_ms=expires_ms,
                )

    def _release_before(self, tick_ms: int) -> Iterator[_Change]:
        """A reservation may end at a tick at which nothing else happens."""
        while self._releases and self._releases[0][0] < tick_ms:
            yield from self._dispatch(self._releases[0][0])

    def _apply(self, change: tuple) -> None:
        if change.kind == _ROAD:
            self._sources[change.city] = sorted(
                [*self._sources[change.city], (change.distance_km, change.from_city)]
            )
        elif change.kind == _RESERVED:
            self._reserve(change.truck_id, change.spell, change.expires_ms)
        elif change.kind == _WITHDRAWN:
            del self._offers[change.truck_id]
        elif change.kind == _OFFERED:
            self._offers[change.truck_id] = change.city, change.spell
            self._line_up(change.truck_id)
        else:
            self._lines[change.city].append(
                [change.expires_ms, change.place, change.place + change.tasks]
            )

    def _dispatch(self, tick_ms: int) -> Iterator[_Change]:
        while self._releases and self._releases[0][0] <= tick_ms:
            _, truck, spell = heapq.heappop(self._releases)
            self._reserved.discard((truck, spell))
            if truck in self._offers:
                self._line_up(truck)
        turns = sorted((line[0][0], city) for city, line in self._lines.items() if line)
        while turns:
            expires_ms, city = heapq.heappop(turns)
            line = self._lines[city]
            if expires_ms >= tick_ms:
                if not (found := self._take_nearest(city, tick_ms)):
                    continue
                yield _Change(_BOOKED, tick_ms, city, line[0][1], *found)
                line[0][1] += 1
            if expires_ms < tick_ms or line[0][1] == line[0][2]:
                line.popleft()
            if line:
                heapq.heappush(turns, (line[0][0], city))

    def _line_up(self, truck: str) -> None:
        standing = self._standing[self._offers[truck][0]]
        heapq.heappush(standing, truck)
        if len(standing) > 2 * len(self._offers):
            standing[:] = sorted(self._offers.keys() & standing)

    def _take_nearest(
        self, city: str, tick_ms: int
    ) -> tuple[str, int, str, float] | None:
        for distance_km, source in self._sources[city]:
            while self._standing[source]:
                truck = heapq.heappop(self._standing[source])
                place, spell = self._offers.get(truck, (None, 0))
                if place == source and (truck, spell) not in self._reserved:
                    self._reserve(truck, spell, tick_ms + self._reservation_ms)
                    return truck, spell, source, distance_km
        return None

    def _reserve(self, truck: str, spell: int, expires_ms: int) -> None:
        self._reserved.add((truck, spell))
        heapq.heappush(self._releases, (expires_ms, truck, spell))
