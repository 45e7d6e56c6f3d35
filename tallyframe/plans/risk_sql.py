"""DuckDB SQL equivalents of the risk queries.

Where a result cannot be expressed in SQL, the query returns the inputs needed to compute it.
"""

from tallyframe.plans.budgets_sql import purchase_ctes
from tallyframe.sources.records_sql import (
    QUOTES_CTES,
    VALID_REQUESTS_CTE,
    YEAR_END_PRICES_CTE,
    to_cents_sql,
)

_MATRIX_SHAPES_CTES = """cells as (select distinct * from risk_cells),
shapes as (
    select request_id, n as n_stocks, symbols,
        n * n - count(*) filter (inside and isfinite(covariance)) as n_missing,
        count(*) filter (not inside) as n_stray,
        if(n_missing + n_stray = 0, list(covariance order by row_no, col_no), null) as matrix
    from (
        select *, row_no between 1 and n and col_no between 1 and n as inside
        from valid left join cells using (request_id))
    group by request_id, n, symbols
)"""

SCORED_ALLOCATIONS = f"""with recursive {VALID_REQUESTS_CTE}, {purchase_ctes()}, {_MATRIX_SHAPES_CTES},
scored as (
    select request_id, counts, shares, cost_cents,
        round(sum(counts[row_no] * covariance * counts[col_no]), 6) as risk
    from allocations join shapes using (request_id) join cells using (request_id)
    where n_missing + n_stray = 0 group by all
)"""

MATRIX_SHAPES = f"with {VALID_REQUESTS_CTE}, {_MATRIX_SHAPES_CTES} select * from shapes"

LOWEST_RISK_ALLOCATION = f"""{SCORED_ALLOCATIONS}
select request_id, shares, cost_cents, risk,
    count(*) over (partition by request_id) as n_allocations
from scored qualify row_number() over (partition by request_id order by risk, counts) = 1
"""

RANKED_ALLOCATIONS = f"""{SCORED_ALLOCATIONS}
select request_id, shares, risk, rank() over (partition by request_id order by risk) as risk_rank
from scored
"""

ALLOCATION_FRONTIER = f"""{SCORED_ALLOCATIONS}, {QUOTES_CTES}, {YEAR_END_PRICES_CTE},
options as (
    select request_id, shares, risk,
        sum(counts[stock_no] * (last_cents - first_cents))::bigint as gain_cents
    from scored join positions using (request_id) join year_end using (symbol)
    group by all having count(*) = max(n)
)
select * from options a
where not exists (
    from options b
    where b.request_id = a.request_id and b.risk <= a.risk and b.gain_cents >= a.gain_cents
        and (b.risk < a.risk or b.gain_cents > a.gain_cents))
"""

ALLOCATION_VALUE_AT_RISK = f"""{SCORED_ALLOCATIONS}, {QUOTES_CTES},
chosen as (
    from scored qualify row_number() over (partition by request_id order by risk, counts) = 1
),
priced as (
    select request_id, quote_day, sum(counts[stock_no] * {to_cents_sql("close_price")})::bigint as value
    from chosen join positions using (request_id) join good using (symbol)
    where counts[stock_no] > 0 and year(quote_day) = 2013
    group by request_id, quote_day, counts having count(*) = len([c for c in counts if c > 0])
),
losses as (
    select *, lag(value) over (partition by request_id order by quote_day) - value as loss
    from priced qualify loss is not null
),
tail as (
    select *, count(*) over (partition by request_id) as n from losses
    qualify rank() over (partition by request_id order by loss desc, quote_day) <= ceil(n / 20)
)
select request_id, shares, coalesce(max(n), 0)::int as n_losses, min(loss) as var_cents,
    avg(loss) as shortfall_cents, first(quote_day order by loss desc, quote_day) as worst_day
from chosen left join tail using (request_id) group by all
"""

HISTORY_RISKS = f"""with recursive {VALID_REQUESTS_CTE}, {purchase_ctes()}, {QUOTES_CTES},
common as (
    select request_id, stock_no, quote_day, close_price
    from positions join good using (symbol) where year(quote_day) = 2013
    qualify count(*) over (partition by request_id, quote_day) = n
),
returns as (
    select request_id, stock_no, quote_day, ln(close_price)
        - ln(lag(close_price) over (partition by request_id, stock_no order by quote_day)) as r
    from common qualify r is not null
),
cells as (
    select request_id, a.stock_no as i, b.stock_no as j, count(*)::int as n_returns,
        covar_samp(a.r, b.r) as covariance
    from returns a join returns b using (request_id, quote_day)
    group by all having n_returns >= 2
)
select request_id, n_returns, shares, sum(counts[i] * covariance * counts[j]) as risk
from allocations join cells using (request_id) group by all
"""
