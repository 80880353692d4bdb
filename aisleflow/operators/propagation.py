"""Fixed-point iteration over weighted links: ``total = seed + links @ total``.

PageRank and the absorption probabilities of a Markov chain both have this form. Each step is a join
and a sum on the same key, so it takes one shuffle. A pass runs several steps as one query, which
shuffles the links only once, and materializes the result to truncate the lineage.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, lit, pmod, sequence

from aisleflow.operators.joins import skew_join
from aisleflow.session import create_isolated_session
from aisleflow.sources.scratch import materialize

STEPS_PER_PASS = 10
LINKS_PER_TASK = 250_000
MAX_TASKS = 20_000

_NODE_KEY = ["slot", "node"]


def _address(node_col: str, relay: Column | int = 0) -> list[Column]:
    """Build the join key of a node or one of its relays, with a leading hash for fast sorting."""
    return [F.hash(node_col).cast("long") + relay, col(node_col)]


def _split_hub_nodes(links: DataFrame, max_links: int) -> DataFrame:
    """Distribute each hub's links across relays to avoid hot join keys.

    A relay is a salted replica of the hub that receives the hub's full total.
    """
    num_relays = col("relays")
    hubs = (
        links.groupBy("source")
        .agg(ceil(F.count("*") / max_links).alias("relays"))
        .filter(num_relays > 1)
    )
    salt = coalesce(pmod(F.hash("target"), num_relays), lit(0))
    salted_links = skew_join(links, hubs, ["source"], "left").select(
        *_address("source", salt), *_address("target"), "share"
    )
    relay_links = hubs.withColumn(
        "relay", explode(sequence(lit(1), num_relays - 1))
    ).select(*_address("source"), *_address("source", col("relay")), lit(1.0))
    return salted_links.union(relay_links).toDF(
        *_NODE_KEY, "target_slot", "target", "share"
    )


def _get_static_plan_settings(spark: SparkSession, row_count: int) -> dict[str, str]:
    """Return Spark settings that fix the shuffle partition count and disable AQE.

    Steps have a known, uniform size, so replanning would only add overhead.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, 10 * row_count // LINKS_PER_TASK
    )
    num_partitions = min(max(2, parallelism, row_count // LINKS_PER_TASK), MAX_TASKS)
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


class LinearIteration:
    """Iterates ``values = seeds + links @ values`` for each column of ``seeds`` except ``node``.

    Steps run in an isolated Spark session, which also owns ``seeds`` and the derived states.
    """

    def __init__(
        self, seeds: DataFrame, links: DataFrame, max_links: int = LINKS_PER_TASK
    ):
        self._caller = seeds.sparkSession
        self._values = seeds.drop("node").columns
        self._session = create_isolated_session(self._caller)
        self._links = materialize(_split_hub_nodes(links, max_links), self._session)
        self.seeds = self._addressed(seeds)
        row_count = self._links.count() + self.seeds.count()
        for key, value in _get_static_plan_settings(self._caller, row_count).items():
            self._session.conf.set(key, value)

    def _addressed(self, nodes: DataFrame) -> DataFrame:
        keyed_nodes = nodes.select(*_address("node"), *self._values).toDF(
            *_NODE_KEY, *self._values
        )
        return materialize(keyed_nodes, self._session)

    def _moved(self, state: DataFrame, links: DataFrame) -> DataFrame:
        contributions = [f"share * {name}" for name in self._values]
        return state.join(links, _NODE_KEY).selectExpr(
            "target_slot", "target", *contributions
        )

    def resume(self, nodes: DataFrame) -> DataFrame:
        """Build a state from the given node values, copying each value to the node's relays."""
        state = self._addressed(nodes)
        is_relay_link = col("target_slot") != _address("target")[0]
        return state.union(self._moved(state, self._links.filter(is_relay_link)))

    def next_pass(self, state: DataFrame) -> DataFrame:
        """Run ``STEPS_PER_PASS`` steps, keeping each starting value as ``<name>_before``."""
        previous_cols = [f"{name}_before" for name in self._values]
        state = state.select(*_NODE_KEY, *self._values)
        previous_state = state.toDF(*_NODE_KEY, *previous_cols)
        sums = [F.sum(name).alias(name) for name in self._values]
        for _ in range(STEPS_PER_PASS):
            state = (
                self.seeds.union(self._moved(state, self._links))
                .groupBy(_NODE_KEY)
                .agg(*sums)
            )
        return materialize(
            state.join(previous_state, _NODE_KEY, "left").fillna(0.0, previous_cols)
        )

    def of_nodes(self, state: DataFrame) -> DataFrame:
        """Filter the relay rows out of a state."""
        return state.filter(col("slot") == _address("node")[0])

    def result(self, state: DataFrame, *columns: Column | str) -> DataFrame:
        """Materialize each ``node`` and the given columns in the caller's session."""
        return materialize(self.of_nodes(state).select("node", *columns), self._caller)


def propagate(
    seeds: DataFrame,
    links: DataFrame,
    tolerance: float,
    first_guess: float = 1.0,
    max_links: int = LINKS_PER_TASK,
) -> DataFrame:
    """Compute each node's ``total``: its ``seed`` plus the weighted totals of its sources.

    ``seeds`` has one row per ``node``. ``links`` has ``source``, ``target`` and the weight
    ``share``. All values must be non-negative and must decay around every cycle. Totals start at
    ``first_guess`` times their seed. ``tolerance`` is relative to each total, so small totals are
    as accurate as large ones, and a node unreachable from any seed stays exactly 0.
    """
    solver = LinearIteration(
        seeds.selectExpr("node", "double(seed) AS total"), links, max_links
    )
    totals = solver.seeds.withColumn("total", col("total") * first_guess)
    delta = F.abs(col("total") - col("total_before"))
    for num_passes in count(1):
        totals = solver.next_pass(totals)
        # Scale the delta by the pass count, since slower convergence implies more remaining error.
        if totals.filter(delta * num_passes > tolerance * col("total")).count() == 0:
            return solver.result(totals, "total")
