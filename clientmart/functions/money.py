"""Deterministic sums of monetary amounts, independent of row order.

Floating-point addition rounds at every step, so a plain ``sum`` depends on partitioning and can vary
by a cent between runs. Here each amount is split into whole units and a fractional part scaled by 1e8. Both are
integers, which doubles add exactly, so the sum is reproducible at the speed of primitive arithmetic, and a very
large amount can't cause a decimal overflow.
"""

from __future__ import annotations


def split_sum(amount: str, over_clause: str = "") -> tuple[str, str]:
    """Sum the whole units and the scaled fractional parts separately. Both sums can be re-aggregated losslessly."""
    whole = f"coalesce(sum(rint({amount})) {over_clause}, 0D)"
    fraction = (
        f"coalesce(sum(rint(({amount} - rint({amount})) * 1e8)) {over_clause}, 0D)"
    )
    return whole, fraction


def combine_split_sum(whole: str, fraction: str) -> str:
    """Combine the two ``split_sum`` results into one amount, rounded to cents (half away from zero)."""
    rounded_via_cents = f"round({whole} * 100 + {fraction} / 1e6) / 100"
    rounded_via_units = f"round({whole} + {fraction} / 1e8, 2)"
    return f"IF(abs({whole}) < 1e13, {rounded_via_cents}, {rounded_via_units})"


def total(amount: str, over_clause: str = "") -> str:
    """Return the sum rounded to cents (half away from zero), or 0.0 if there are no rows.

    Pass ``over_clause`` to use it as a window function.
    """
    return combine_split_sum(*split_sum(amount, over_clause))


def subtotal(amount: str) -> str:
    """Return the unrounded sum, for pre-aggregating before ``total``."""
    whole, fraction = split_sum(amount)
    return f"({whole} + {fraction} / 1e8)"


def round_to_cents(amount: str) -> str:
    """Round a difference or product to cents, first removing floating-point error that could misround a half cent."""
    return f"round(round({amount}, 8), 2)"
