"""The shared steps of one payments run, built lazily and at most once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paylens.functions.fx import DEFAULT_FACTOR, DEFAULT_FALLBACK
from paylens.operators import aggregates as agg
from paylens.operators import facts, quality
from paylens.operators.currency import resolve_rate
from paylens.session import ensure_checkpoint_dir
from paylens.sources.tables import STATE_CODES, Inputs, read_table


class PaymentsRun:
    """Inputs, cleaned tables, the run's rate and the fact for one source folder.

    Properties are DataFrames (lazy plans); only ``rate`` runs a small Spark
    job when first used.
    """

    def __init__(self, spark: SparkSession, source_dir: str, factor: float = DEFAULT_FACTOR,
                 fallback: float = DEFAULT_FALLBACK, rate: float | None = None,
                 inputs: Inputs | None = None,
                 state_codes: DataFrame | None = None):
        self.spark = spark
        self._state_codes = state_codes
        self.source_dir = source_dir
        self.factor = factor
        self.fallback = fallback
        self._rate = rate
        self.inputs = inputs or Inputs.from_dir(spark, source_dir)

    @cached_property
    def rate(self) -> float:
        if self._rate is not None:
            return float(self._rate)
        return resolve_rate(self.inputs.fx_responses, self.factor, self.fallback)

    @cached_property
    def state_codes(self) -> DataFrame:
        if self._state_codes is not None:
            return self._state_codes
        return read_table(self.spark, self.source_dir, STATE_CODES)

    @cached_property
    def valid(self) -> DataFrame:
        return quality.valid_payments(self.inputs.payments)

    @cached_property
    def active(self) -> DataFrame:
        return quality.active_orders(self.inputs.orders)

    @cached_property
    def joined(self) -> DataFrame:
        return facts.join_payments_orders(self.valid, self.active)

    @cached_property
    def fact(self) -> DataFrame:
        return facts.payments_fact(self.valid, self.active, self.inputs.customers, self.rate)

    @cached_property
    def totals(self) -> DataFrame:
        return facts.state_method_totals(self.valid, self.active, self.inputs.customers, self.rate)

    @cached_property
    def settled_totals(self) -> DataFrame:
        """The totals, computed once and kept in the shared folder, for jobs that use them several times."""
        ensure_checkpoint_dir(self.spark)
        return self.totals.checkpoint(eager=True)

    @cached_property
    def order_level(self) -> DataFrame:
        return facts.order_level_fact(self.valid, self.active, self.inputs.customers)

    @cached_property
    def order_method_level(self) -> DataFrame:
        return facts.order_level_fact(self.valid, self.active, self.inputs.customers, ("order_id", "payment_type"))

    @property
    def _totals_now(self) -> DataFrame:
        """The settled totals if this run has them, else the plan."""
        return self.__dict__.get("settled_totals", self.totals)

    @cached_property
    def by_state(self) -> DataFrame:
        return agg.revenue_by_state(self._totals_now)

    @cached_property
    def by_method(self) -> DataFrame:
        return agg.revenue_by_method(self._totals_now)

    @cached_property
    def states_ranked(self) -> DataFrame:
        return agg.rank_by(self.by_state, "customer_state")

    @cached_property
    def methods_ranked(self) -> DataFrame:
        return agg.rank_by(self.by_method, "payment_type")

    def critical_fact(self, statuses=quality.CRITICAL_STATUSES, orders: DataFrame | None = None) -> DataFrame:
        """The fact restricted to critical statuses, filtered on the orders before joining."""
        source_orders = self.active if orders is None else orders
        crit = source_orders.filter(source_orders["order_status"].isin(*statuses))
        return facts.critical_rows(self.valid, crit, self.inputs.customers, self.rate)

    def critical_orders(self) -> DataFrame:
        return agg.critical_orders(self.critical_fact())
