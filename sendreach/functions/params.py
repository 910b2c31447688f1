"""Query-string parameters as Spark column expressions.

Two rules are provided:

* the legacy substring rule: the value of ``name`` is the text
  after the first occurrence of ``name=`` anywhere in the string, up to the
  next ``&``.  It is null when ``name=`` does not occur or no ``&`` follows,
  so a last parameter is never found and ``seq=7&q=cat&`` gives ``q`` = ``7``;
* the anchored rule: split at every ``&`` and take the value of the first
  item whose name is exactly ``name``; a last item counts.

Neither rule decodes the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def substring_param(text: Column, name: str) -> Column:
    """Raw value of ``name`` by the substring rule, or null."""
    key = name + "="
    start = F.instr(text, key)
    rest = F.substr(text, start + len(key))
    amp = F.instr(rest, "&")
    return F.when((start > 0) & (amp > 0), F.substr(rest, F.lit(1), amp - 1))


def anchored_param(text: Column, name: str) -> Column:
    """Raw value of the first ``&``-separated item named exactly ``name``.

    An item's name is its text before the first ``=``; an item without ``=``
    has no value, which gives null.
    """
    items = F.split(text, "&", -1)
    item = F.try_element_at(
        F.filter(items, lambda x: F.substring_index(x, "=", 1) == F.lit(name)),
        F.lit(1),
    )
    eq = F.instr(item, "=")
    return F.when(eq > 0, F.substr(item, eq + 1))
