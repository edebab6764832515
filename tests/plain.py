"""The rules of the similarity job in plain Python, for comparison on small tables."""

import math
from collections import defaultdict
from itertools import combinations


def add(numbers):
    """Sum from left to right without the corrections that sum() makes, as the job adds."""
    total = 0.0
    for x in numbers:
        total += x
    return total


def attempt(row, columns):
    """An attempt from a row (dict) with score texts, or the reason why it is none."""
    if row["TENANTID"] is None:
        return "no_tenant"
    if row["USERID"] is None:
        return "no_user"
    cells = [(c, row[c]) for c in columns if row[c] is not None]
    while cells and cells[-1][1] == "":
        cells.pop()
    scores = {}
    for column, text in cells:
        try:
            scores[column] = float(text)
        except ValueError:
            return "bad_score"
    values = list(scores.values())
    return {
        "key": row["row_key"],
        "cohort": (row["TENANTID"], row["TESTID"] or "null"),
        "user": row["USERID"].ljust(9, "*"),
        "time": row["ETLINSERTTIME"],
        "scores": scores,
        "values": values,
        "mean": add(values) / len(values) if values else None,
        "high": any(v > 10 for v in values if not math.isnan(v)),
    }


def by_cohort(attempts):
    groups = defaultdict(list)
    for a in attempts:
        groups[a["cohort"]].append(a)
    return groups


def eligible(group, min_dims=10):
    """The attempts of one cohort that take part in pairing."""
    if min(len(a["values"]) for a in group) < min_dims:
        return []
    floor = 70 if any(a["high"] for a in group) else 7
    kept = [a for a in group if a["mean"] >= floor or math.isnan(a["mean"])]
    return kept if len(kept) > 1 else []


def similarity(gaps, max_gap=2.0, least=80.0):
    """Similarity of two attempts by their gaps, or None if they don't match."""
    if not all(abs(g) <= max_gap for g in gaps):
        return None
    found = 1 / (1 + 0.02 * math.sqrt(add(g * g for g in gaps))) * 100
    return found if found > least else None


def gaps_by_place(left, right):
    other = right["values"]
    return [x - (other[i] if i < len(other) else 0.0) for i, x in enumerate(left["values"])]


def pairs(group):
    """Unordered pairs, the smaller key on the left."""
    return combinations(sorted(group, key=lambda a: a["key"]), 2)


def matches(attempts, min_dims=10, max_gap=2.0, least=80.0):
    """(left, right, similarity) of all matching pairs of different people."""
    found = []
    for group in by_cohort(attempts).values():
        for left, right in pairs(eligible(group, min_dims)):
            score = similarity(gaps_by_place(left, right), max_gap, least)
            if left["user"] != right["user"] and score is not None:
                found.append((left, right, score))
    return found


def results(attempts):
    """Stored similarity by (tenant, test, user, other user), from the match with the greatest keys."""
    chosen = {}
    for left, right, score in sorted(matches(attempts), key=lambda m: (m[0]["key"], m[1]["key"])):
        for a, b in ((left, right), (right, left)):
            chosen[(*left["cohort"], a["user"], b["user"])] = (score, left, right)
    return chosen


def row_key(tenant, test, user, other):
    head = tenant[:6]
    return f"{int(head) % 256 if head.isdigit() else 0:03d}_{tenant}_{test}_{user}_{other}"
