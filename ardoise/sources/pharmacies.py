"""The set of pharmacies (tenants) that a job is scoped to."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sets larger than _MAX_NAMED are represented by their ids modulo _MODULUS. All common job counts
# divide the modulus, so a remainder still identifies which of those jobs a pharmacy belongs to.
_MAX_NAMED, _MODULUS = 16, 5040


class Pharmacies(NamedTuple):
    """A set of pharmacies. ``ids`` holds tenant ids, or their remainders if ``modulus`` is set."""

    ids: tuple[int, ...]
    modulus: int = 0

    @classmethod
    def of(cls, selection: "Pharmacies | int | None") -> "Pharmacies":
        """Convert to ``Pharmacies``: an id selects one pharmacy, and None selects all."""
        if selection is None:
            return ALL_PHARMACIES
        return selection if isinstance(selection, cls) else cls((int(selection),))

    @classmethod
    def around(cls, rows: DataFrame) -> "Pharmacies":
        """Return a superset of the pharmacies in ``rows``; it gets coarser as their number grows."""
        tenants = rows.select("tenant_id").dropna()
        if len(tenant_ids := tenants.distinct().take(_MAX_NAMED + 1)) <= _MAX_NAMED:
            return cls(tuple(sorted(tenant_id for (tenant_id,) in tenant_ids)))
        remainders = (
            tenants.selectExpr(f"pmod(tenant_id, {_MODULUS})").distinct().collect()
        )
        if 2 * len(remainders) > _MODULUS:
            return ALL_PHARMACIES
        return cls(tuple(sorted(remainder for (remainder,) in remainders)), _MODULUS)

    def condition(self) -> Column:
        """Return a predicate matching rows whose ``tenant_id`` is in this set."""
        if self == ALL_PHARMACIES:
            return F.lit(True)
        tenant_expr = (
            f"pmod(tenant_id, {self.modulus:d})" if self.modulus else "tenant_id"
        )
        in_list = ", ".join(f"{value:d}" for value in self.ids)
        return F.expr(f"{tenant_expr} IN ({in_list})" if in_list else "false")

    def overlaps(self, other: "Pharmacies") -> bool:
        """Return whether the sets share an id. The Chinese remainder theorem avoids a search."""
        gcd = math.gcd(self.modulus, other.modulus)
        left, right = (
            {n % gcd if gcd else n for n in side.ids} for side in (self, other)
        )
        return not left.isdisjoint(right)


ALL_PHARMACIES = Pharmacies((0,), 1)
NO_PHARMACIES = Pharmacies(())
