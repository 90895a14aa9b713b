"""Repairing the structure of conversations: roles that alternate, no blank, repeated or cut turns.

A conversation is well formed when its roles are an optional ``system`` turn
and then pairs of ``user`` and ``assistant`` turns. Its turns are aligned with
that pattern at every length it can have, by the Wagner-Fischer table. All
lengths share one table, because the shorter patterns are the ends of the
longer ones. Ukkonen's bands keep the table narrow: a repair that is easily
found gives a cost, and cells that can't lead to a cheaper one are left out.

Only roles and marks of a few bytes a turn go to Python; texts stay in Spark.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What edits cost, and what a cut-off turn costs that stays.
REROLE, DELETE, INSERT, STAYS_CUT = 1, 2, 5, 5
#: Marks of a turn's first fault.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\x0c\r"
_NEVER = 1 << 40


def _simple_cost(roles: str, faults: str) -> int:
    """Cost of a plain repair: delete blank and repeated turns, rename the rest in turn."""
    cost, expected = 0, "u"
    for place, (role, fault) in enumerate(zip(roles, faults)):
        if fault in (BLANK, DUPLICATE):
            cost += DELETE
        else:
            cost += STAYS_CUT * (fault == TRUNCATED) + REROLE * (role != expected)
            expected = "a" if expected == "u" else "u"
    return cost + INSERT * (expected == "a")


def _stay(role: str, fault: str, wanted: str) -> int:
    """Cost of letting a turn stand where the pattern wants a role."""
    if fault in (BLANK, DUPLICATE) or (wanted == "s" and role != "s"):
        return _NEVER
    return REROLE * (role != wanted) + STAYS_CUT * (fault == TRUNCATED)


def cheapest_repair(roles: str, faults: str) -> tuple[int, str, str, list[int]]:
    """Cost and audit of the cheapest repair, and the turns that it leaves.

    ``roles`` has one letter a turn and ``faults`` one mark. The audit lists the
    edits in order: Delete, Insert, Keep, Rerole; of equally cheap ones it is
    the first in the alphabet. The turns that are left come as one letter each
    and as their old places, -1 for inserted ones.
    """
    n, best = len(roles), min(_simple_cost(roles, faults), DELETE * len(roles))
    more, fewer = best // INSERT, best // DELETE

    # rest[i][j]: cost of making turns i.. into the last j roles of the pattern, which end in "ua".
    rest: list[dict[int, int]] = [{} for _ in range(n + 1)]
    for i in range(n, -1, -1):
        row, below = rest[i], rest[i + 1] if i < n else {}
        for j in range(max(0, n - i - fewer), n - i + more + 1):
            cost = 0 if i == n and j == 0 else _NEVER
            if i < n:
                cost = below.get(j, _NEVER) + DELETE
                if j:
                    cost = min(cost, below.get(j - 1, _NEVER) + _stay(roles[i], faults[i], "ua"[j % 2]))
            if j:
                cost = min(cost, row.get(j - 1, _NEVER) + INSERT)
            if cost <= best:
                row[j] = cost

    # The same behind a system turn that is still to come.
    led: list[dict[int, int]] = [{} for _ in range(n + 1)]
    for i in range(n - 1, -1, -1):
        stay = _stay(roles[i], faults[i], "s")
        for j in {*led[i + 1], *(rest[i + 1] if stay < _NEVER else ())}:
            if j and j % 2 == 0:
                led[i][j] = min(led[i + 1].get(j, _NEVER) + DELETE, rest[i + 1].get(j, _NEVER) + stay)

    def audit(leading: bool, j: int) -> tuple[str, str, list[int]]:
        """The first audit in the alphabet among the cheapest ones for one length of the pattern."""
        i, edits, names, places = 0, [], [], []
        while i < n or j:
            table = led if leading else rest
            cost = table[i][j]
            wanted = "s" if leading else "ua"[j % 2]
            if i < n and table[i + 1].get(j, _NEVER) + DELETE == cost:
                edits.append("D")
                i += 1
                continue
            if not leading and j and rest[i].get(j - 1, _NEVER) + INSERT == cost:
                edits.append("I")
                places.append(-1)
            else:
                edits.append("K" if roles[i] == wanted else "R")
                places.append(i)
                i += 1
            names.append(wanted)
            leading, j = False, j if leading else j - 1
        return "".join(edits), "".join(names), places

    ends = [(cost, leading, j) for leading, table in ((False, rest), (True, led)) for j, cost in table[0].items() if j % 2 == 0]
    least = min(cost for cost, _, _ in ends)
    return least, *min(audit(leading, j) for cost, leading, j in ends if cost == least)


_REPAIR = "struct<cost:long,audit:string,names:string,places:array<int>>"


def _repair(roles: pa.Array, faults: pa.Array) -> pa.Array:
    found = [cheapest_repair(*turns) for turns in zip(roles.to_pylist(), faults.to_pylist())]
    kinds = {"cost": pa.int64(), "audit": pa.string(), "names": pa.string(), "places": pa.list_(pa.int32())}
    columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds.values())]
    return pa.StructArray.from_arrays(columns, list(kinds))


def _first_fault() -> Column:
    """The mark of a turn's first fault; ``__seen`` counts its like up to it."""
    bare = F.rtrim("text", F.lit(_SPACE))
    return (
        F.when(F.length(bare) == 0, BLANK).when(F.col("__seen") > 1, DUPLICATE)
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )


def _repaired_turns() -> Column:
    """The turns that are left, with their new roles; inserted ones are empty."""
    def turn(place: Column, k: Column) -> Column:
        name = F.substr("repair.names", k + 1, F.lit(1))
        old = F.when(place >= 0, F.get("turns", place))
        new_role = F.when(name == "u", ROLES["u"]).when(name == "a", ROLES["a"])
        return F.struct(
            F.when(F.left(old["role"], F.lit(1)) == name, old["role"]).otherwise(new_role).alias("role"),
            F.coalesce(old["text"], F.lit("")).alias("text"),
        )

    return F.transform("repair.places", turn)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``; the faults found: ``gaps`` in the turn numbers, ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (neighbouring roles that can't
    follow each other); ``cost`` and ``audit`` of the cheapest repair; and
    ``repaired``, the turns after it as an array of role and text.

    Turns are taken in the order of their number, those without one first, then
    by role and text. Null roles and texts count as one space, so such a turn
    needs a new role or is blank. Turns with a null ``conv_id`` form one
    conversation. Other columns are ignored; an empty table gives no rows.
    """
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    # One shuffle by conversation serves the search for repeated turns and the grouping.
    rows = turns.select(
        "conv_id", F.col("turn").cast("long"), *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    ).repartition("conv_id").withColumn("__seen", F.row_number().over(alike))
    turn = F.struct("turn", "role", "text", "__seen", _first_fault().alias("fault"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    marked = grouped.withColumns({
        "roles": F.array_join(F.transform("turns", lambda t: F.rpad(F.left(t["role"], F.lit(1)), 1, " ")), ""),
        "faults": F.array_join("turns.fault", ""),
        "numbers": F.array_compact("turns.turn"),
    })

    def number(mark: str) -> Column:
        return F.regexp_count("faults", F.lit(mark)).cast("long")

    gaps = F.array_max("numbers") - F.array_min("numbers") + 1 - F.size(F.array_distinct("numbers"))
    # Neighbours overlap, so the allowed pairs are looked for from every place.
    allowed = F.regexp_count("roles", F.lit("(?=su|ua|au)"))
    return marked.withColumn("repair", F.arrow_udf(_repair, _REPAIR)("roles", "faults")).select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), number(BLANK).alias("blank"),
        number(DUPLICATE).alias("duplicate"), number(TRUNCATED).alias("truncated"),
        (F.length("roles") - 1 - allowed).cast("long").alias("illegal"), "repair.cost", "repair.audit",
        _repaired_turns().alias("repaired"),
    )
