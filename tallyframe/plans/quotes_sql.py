"""DuckDB SQL equivalents of the quote queries."""

from tallyframe.sources.records_sql import QUOTES_CTES

FINITE_MOVE = "isfinite(open_price) and isfinite(close_price)"

DIRECTION_COUNTS = f"""
    count(*) filter ({FINITE_MOVE} and close_price > open_price) as gained,
    count(*) filter ({FINITE_MOVE} and close_price < open_price) as lost,
    count(*) filter ({FINITE_MOVE} and close_price = open_price) as unchanged"""

DAILY_LOG_RETURNS = f"""with {QUOTES_CTES}
select quote_id, symbol, quote_day,
    ln(lead(close_price) over (partition by symbol order by quote_day, quote_id))
        - ln(close_price) as log_return
from dated where year(quote_day) = 2013 and isfinite(close_price) and close_price > 0
qualify log_return is not null
"""

SYMBOL_PRICE_LISTS = f"""with {QUOTES_CTES}
select symbol, year(quote_day)::int as year, count(*) as n_quotes,
    list(quote_day::varchar order by quote_day, quote_id) as quote_days,
    list(if(isfinite(close_price), close_price, null) order by quote_day, quote_id) as closes,
    list(volume order by quote_day, quote_id) as volumes
from dated group by all
"""

MARKET_BREADTH = f"""with {QUOTES_CTES}
select period, {DIRECTION_COUNTS}, sum(coalesce(volume, 0))::bigint as volume
from (select *, unnest([quote_day::varchar, 'ALL']) as period from standing where {FINITE_MOVE})
group by period
"""

PROFITABLE_DAY_PAIRS = f"""with {QUOTES_CTES}
select a.symbol, count(*) as n_pairs,
    count(*) filter (b.close_price > a.close_price) as n_rising,
    count(*) filter (b.close_price < a.close_price) as n_falling,
    max(ln(b.close_price) - ln(a.close_price)) as best_log_return
from good a join good b on a.symbol = b.symbol and a.quote_day < b.quote_day
group by all
"""

STEADY_GAINERS = f"""with {QUOTES_CTES},
months as (
    select symbol, date_trunc('month', quote_day) as month, arg_max(close_price, quote_day) as value
    from good group by all
),
rates as (
    select symbol, lag(value) over (partition by symbol order by month) as previous,
        (value - previous) / previous as rate
    from months
)
select symbol, count(*)::int as n_months, (count(*) filter (rate > 0))::int as up_months,
    avg(rate) filter (rate <> 0) as avg_rate
from rates group by symbol
"""
