"""Reusable DataFrame operators: table changes (update, upsert, insert-missing,
document replacement, key issue, finalized-period refusal), lookup joins (child
totals, dimension keys, top-1, wildcard NULL keys, fallbacks, parents, code
translation), grouped aggregates (bucketed sums, ratios, latest per group, proration,
balancing entries, running totals), as-of joins, effective-dated history, skew-safe
sequences and distributed numbering."""
