"""DuckDB SQL equivalents of the budget queries."""

from tallyframe.sources.records_sql import (
    QUOTES_CTES,
    VALID_REQUESTS_CTE,
    YEAR_END_PRICES_CTE,
)


def purchase_ctes(
    requests_table: str = "valid", max_count: str = "budget + slack"
) -> str:
    """Build the ``purchases``, ``solutions`` and ``allocations`` CTEs.

    ``purchases`` enumerates every purchase that costs at most the cash plus the tolerance.
    """
    return f"""partial as (
        select request_id, prices, budget, slack, []::bigint[] as counts, 0::bigint as cost_cents
        from {requests_table}
        union all
        select request_id, prices, budget, slack, list_append(counts, k), cost_cents + k * price
        from (
            select *, prices[len(counts) + 1] as price,
                unnest(range(least((budget + slack - cost_cents) // price, {max_count}) + 1)) as k
            from partial where len(counts) < len(prices))
    ), purchases as (
        select *, array_to_string(counts, ',') as shares, counts[-1] * prices[-1] as last_amount,
            last_amount > budget or cost_cents - last_amount > budget as beyond_cap
        from partial where len(counts) = len(prices)
    ), solutions as (select * from purchases where cost_cents >= budget - slack),
    allocations as (select * from solutions where not beyond_cap)"""


_WITH_CLAUSE = f"with recursive {VALID_REQUESTS_CTE}, {purchase_ctes()}"

SHARE_COST_LADDER = f"""with {VALID_REQUESTS_CTE}
select request_id, stock_no, n_shares, n_shares * price as cost_cents
from (select *, unnest(range(budget // price + 1)) as n_shares from positions)
"""

WEIGHTED_SUM_SOLUTIONS = (
    f"{_WITH_CLAUSE} select request_id, shares, cost_cents, beyond_cap from solutions"
)

POSITIVE_ALLOCATIONS = f"""{_WITH_CLAUSE}
select request_id, shares, cost_cents from allocations where list_min(counts) > 0
"""

SUBSET_SUM_PICKS = f"""with recursive {VALID_REQUESTS_CTE}, {purchase_ctes(max_count="1")}
select request_id,
    array_to_string([i for i in range(1, len(counts) + 1) if counts[i] = 1], ',') as stock_nos,
    list_sum(counts)::int as n_stocks, cost_cents
from solutions where n_stocks > 0
"""

FULLEST_ALLOCATION = f"""with recursive {VALID_REQUESTS_CTE},
strict as (select * replace (0::bigint as slack) from valid), {purchase_ctes("strict")},
best as (
    select request_id, shares, budget - cost_cents as spare_cents from purchases
    where spare_cents <= 1000
    qualify row_number() over (partition by request_id order by spare_cents, counts) = 1
)
select request_id, shares, spare_cents from valid left join best using (request_id)
"""

ALLOCATION_WAY_COUNTS = f"""{_WITH_CLAUSE},
ways as (
    select request_id,
        count(*) filter (cost_cents < valid.budget) as n_under,
        count(*) filter (cost_cents = valid.budget) as n_exact,
        count(*) filter (cost_cents > valid.budget) as n_over
    from valid left join solutions using (request_id) group by all
)
select request_id, n_exact is not null as is_valid, n_under, n_exact, n_over
from invest_requests left join ways using (request_id)
"""

MARKET_PRICED_ALLOCATIONS = f"""with recursive {VALID_REQUESTS_CTE}, {QUOTES_CTES}, {YEAR_END_PRICES_CTE},
quoted as (
    select request_id, list(last_cents order by stock_no) as prices
    from positions join year_end using (symbol) where last_cents > 0
    group by request_id having count(*) = max(n)
),
repriced as (select quoted.*, budget, slack from quoted join valid using (request_id)),
{purchase_ctes("repriced")}
select request_id, shares, cost_cents from allocations
"""
