"""Groups of airborne aircraft linked by chains of close pairs, per snapshot.

Two aircraft of the same snapshot are linked when their great-circle distance
(sphere of radius 6371 km) is at most ``max_km`` and their barometric
altitudes differ by at most ``max_alt`` metres; groups are the connected
components of these links.

Everything runs as Spark joins and aggregations, so no snapshot, place or
group is ever gathered into one task:

1. Repeated sightings collapse to distinct positions per snapshot, and
   positions to clusters: boxes so small that all positions inside are linked.
   Around a busy airport links therefore join boxes, not pairs of aircraft.
2. Linked clusters come from a grid join.  Positions are placed in cells of the
   3-D Earth coordinates (a few link distances wide) and of altitude (a few
   altitude limits tall).  Each position probes only the cells its
   neighbourhood reaches, at most two per axis, and candidate pairs from one
   cell count when the exact distance and altitude tests pass.  However many
   pairs link two clusters, they are reduced to one link where they are found.
3. Components come from rounds of minimum-label propagation with pointer
   jumping over the links; each round is checkpointed, so a lost executor
   recomputes one round, not the whole chain.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import stamps
from skytally.operators.kpis import non_empty
from skytally.plans.workspace import checkpoint_root

EARTH_RADIUS_KM = 6371.0

# Cells are this many link distances wide (and altitude limits tall): wider
# than twice the reach, so a neighbourhood touches at most two cells per axis.
CELL_REACHES = 3

# Relative slack on the cell reach, covering rounding between the 3-D cell
# coordinates and the great-circle test; only affects which cells are probed.
REACH_SLACK = 1e-6


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))))


def _finite(c: str) -> Column:
    return ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))


def _probe_offsets(value: Column, side: float, reach: float) -> Column:
    """Cell offsets (0, and -1 or +1 near a border) a neighbourhood of ``reach`` touches."""
    into = value - F.floor(value / side) * side
    return F.filter(
        F.array(
            F.lit(0),
            F.when(into <= reach, F.lit(-1)),
            F.when(side - into <= reach, F.lit(1)),
        ),
        lambda o: o.isNotNull(),
    )


def _chord(km: float) -> float:
    """The straight line under a great-circle distance: it bounds every coordinate difference."""
    return 2 * EARTH_RADIUS_KM * math.sin(km / (2 * EARTH_RADIUS_KM))


def _coordinates() -> list[Column]:
    """The place of ``pos`` in km from the Earth's centre, altitude left out."""
    phi, lam = F.radians("pos.latitude"), F.radians("pos.longitude")
    return [EARTH_RADIUS_KM * c for c in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def cluster(max_km: float, max_alt: float) -> Column:
    """The box of ``pos``; its diagonal is within ``max_km`` and its height within ``max_alt``."""
    side, height = (1 - REACH_SLACK) * _chord(max_km) / math.sqrt(3), (1 - REACH_SLACK) * max_alt
    return F.struct(*[F.floor(c / side) for c in _coordinates()], F.floor(F.col("pos.baro_altitude") / height))


def linked_clusters(positions: DataFrame, max_km: float, max_alt: float) -> DataFrame:
    """Clusters with a close pair between them: ``(ingested_at, a, b)`` with ``a < b``, from a grid join.

    ``positions`` holds distinct ``(ingested_at, pos, cluster)`` rows, ``pos``
    being the struct ``(latitude, longitude, baro_altitude)``.
    """
    chord = _chord(max_km)
    reach, alt_reach = chord * (1 + REACH_SLACK), max_alt * (1 + REACH_SLACK)
    side, height = CELL_REACHES * chord, CELL_REACHES * max_alt
    x, y, z = _coordinates()
    axes = {
        "cx": (x, side, reach),
        "cy": (y, side, reach),
        "cz": (z, side, reach),
        "ca": (F.col("pos.baro_altitude"), height, alt_reach),
    }
    placed = positions.select(
        "ingested_at",
        "pos",
        "cluster",
        *[F.floor(v / s).alias(n) for n, (v, s, _) in axes.items()],
        *[_probe_offsets(v, s, r).alias(f"{n}_off") for n, (v, s, r) in axes.items()],
    )
    homes = placed.select("ingested_at", F.col("pos").alias("b"), F.col("cluster").alias("cluster_b"), *axes)
    probes = placed.select(
        "ingested_at", F.col("pos").alias("a"), F.col("cluster").alias("cluster_a"), *axes, *[f"{n}_off" for n in axes]
    )
    for n in axes:
        rest = [c for c in probes.columns if c != f"{n}_off"]
        probes = probes.select(*rest, F.explode(f"{n}_off").alias("step"))
        probes = probes.withColumn(n, F.col(n) + F.col("step")).drop("step")
    pairs = probes.join(homes, ["ingested_at", *axes]).where(F.col("cluster_a") < F.col("cluster_b"))
    linked = (
        F.abs(F.col("a.baro_altitude") - F.col("b.baro_altitude")) <= max_alt
    ) & (
        haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
        <= max_km
    )
    links = pairs.where(linked)
    return links.select("ingested_at", F.col("cluster_a").alias("a"), F.col("cluster_b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Component label per linked node: ``(ingested_at, node, label)``.

    ``links`` holds ``(ingested_at, a, b)``.  The label is the smallest node of
    the component.  Each round takes the smallest label among a node and its
    neighbours, then replaces every label by its own node's label (pointer
    jumping); labels only decrease and the rounds stop when none changes.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    both = links.select("ingested_at", F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        links.select("ingested_at", F.col("b").alias("node"), F.col("a").alias("other"))
    ).checkpoint()
    labels = (
        both.groupBy("ingested_at", "node")
        .agg(F.min("other").alias("lowest"))
        .select("ingested_at", "node", F.least("node", "lowest").alias("label"))
        .checkpoint()
    )
    while True:
        of_other = labels.select("ingested_at", F.col("node").alias("other"), F.col("label").alias("seen"))
        seen = both.join(of_other, ["ingested_at", "other"]).groupBy("ingested_at", "node").agg(
            F.min("seen").alias("seen")
        )
        spread = labels.join(seen, ["ingested_at", "node"]).select(
            "ingested_at", "node", F.col("label").alias("before"), F.least("label", "seen").alias("label")
        )
        parent = spread.select("ingested_at", F.col("node").alias("label"), F.col("label").alias("up"))
        jumped = spread.join(parent, ["ingested_at", "label"], "left").select(
            "ingested_at",
            "node",
            F.least("label", F.coalesce("up", "label")).alias("label"),
            "before",
        )
        jumped = jumped.checkpoint()
        moved = jumped.where(F.col("label") != F.col("before")).limit(1).count()
        labels = jumped.drop("before")
        if not moved:
            return labels


def proximity_groups(state_vectors: DataFrame, max_km: float = 10.0, max_alt: float = 300.0) -> DataFrame:
    """Groups of airborne aircraft within ``max_km`` and ``max_alt`` of a neighbour, per snapshot.

    One row per group of at least two distinct aircraft addresses:
    ``members`` in ascending code-point order, ``group_key`` the first of them.
    Positions with a non-finite coordinate can never be within reach of
    another, so they are left out from the start.
    """
    airborne = state_vectors.where(
        (F.col("on_ground") == F.lit(False))
        & non_empty("icao24")
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("baro_altitude").isNotNull()
    )
    sightings = (
        airborne.select(
            stamps.ingested_at("source_file").alias("ingested_at"),
            "icao24",
            F.struct("latitude", "longitude", "baro_altitude").alias("pos"),
        )
        .where(F.col("ingested_at").isNotNull())
        .where(_finite("pos.latitude") & _finite("pos.longitude") & _finite("pos.baro_altitude"))
        .distinct()
        .withColumn("cluster", cluster(max_km, max_alt))
    )
    positions = sightings.select("ingested_at", "pos", "cluster").distinct()
    labels = components(linked_clusters(positions, max_km, max_alt))
    labelled = sightings.join(
        labels.select("ingested_at", F.col("node").alias("cluster"), "label"), ["ingested_at", "cluster"], "left"
    ).select("ingested_at", F.coalesce("label", "cluster").alias("label"), "icao24")
    groups = labelled.groupBy("ingested_at", "label").agg(F.array_sort(F.collect_set("icao24")).alias("members"))
    return groups.where(F.size("members") >= 2).select(
        "ingested_at",
        F.col("members")[0].alias("group_key"),
        "members",
        F.size("members").cast("int").alias("size"),
    )
