"""DuckDB common table expressions (CTEs) that parse the raw tables.

The reference queries build on these CTEs. They favour the simplest formulation, with global
windows and pairwise joins, so that they stay independent of the Spark implementation.
"""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

CENSUS_RECORDS_CTE = """records as (
    select file_name,
        substr(raw_line, 1, 4)::int as year,
        substr(raw_line, 5, 2) as state,
        substr(raw_line, 7, 5) as fips,
        substr(raw_line, 14, 1) = '1' as is_white,
        substr(raw_line, 14, 1) = '2' as is_black,
        substr(raw_line, 15, 1) = '1' as is_hispanic,
        substr(raw_line, 16, 1) = '1' as is_male,
        5 * (substr(raw_line, 17, 2)::int - 1) as age,
        substr(raw_line, 19, 8)::int as population
    from (
        select file_name,
            if(regexp_full_match(raw_line[1:4] || raw_line[14:26], '[0-9]{17}'), raw_line, null)
                as raw_line
        from census_lines)
    where raw_line is not null
)"""

COUNTY_ENTRIES_CTE = """entries as (
    select f[1] as state, f[2] as county, f[3] || f[4] as fips
    from (select string_split(rtrim(raw_line, ','), ',') as f from county_lines)
    where len(f) >= 4
)"""

HOLDINGS_CTE = f"""holdings as (
    select raw_line, [try_cast(x as double) for x in f] as w
    from (select raw_line, string_split(rtrim(raw_line, chr(9)), chr(9)) as f from holding_lines)
    where len(f) = 4 and len([
        x for x in f if regexp_full_match(x, ' *{NUMBER_PATTERN} *') and isfinite(try_cast(x as double))
    ]) = 4
)"""

EMPLOYEES_CTE = rf"""employees as (
    select f[1] as name, try_cast(f[2] as int) as age, try_cast(f[3] as double) as income
    from (
        select list_filter([
            regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            for x in string_split(raw_line, ' ')
        ], lambda x: x <> '') as f
        from employee_lines)
    where regexp_full_match(f[2], '[+-]?[0-9]+') and age is not null
        and regexp_full_match(f[3], '{NUMBER_PATTERN}') and isfinite(income)
)"""


def unicode_upper_sql(expr: str) -> str:
    """Build uppercasing SQL that, unlike DuckDB's ``upper``, expands ``ß`` and Latin ligatures."""
    for letter in "ßﬀﬁﬂﬃﬄﬅﬆ":
        expr = f"replace({expr}, '{letter}', '{letter.upper()}')"
    return f"upper({expr})"


MESSAGES_CTE = rf"""messages as (
    select file_name, f[1] as id_text, try_cast(f[1] as bigint) as id, f[2] as user_id,
        f[3] as body, f[4] as created_at,
        regexp_split_to_array({unicode_upper_sql("f[3]")}, '[\x09-\x0d ]') as tokens,
        [t for t in tokens if regexp_full_match(t, '\$[A-Z]{{1,5}}')] as cashtags,
        [t for t in tokens if regexp_full_match(t, '#[A-Z0-9_]+')] as hashtags,
        cashtags[1] as ticker,
        try_strptime(f[4], '%Y-%m-%d %H:%M:%S') as parsed,
        if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = f[4] and year(parsed) > 0, parsed, null)
            as written
    from (select file_name, string_split(rtrim(raw_line, chr(9)), chr(9)) as f from message_lines)
    where len(f) >= 4 and regexp_full_match(f[1], '[0-9]+') and id is not null
)"""


def quote_ctes(table: str = "daily_quotes", prefix: str = "") -> str:
    """Build quote CTEs: ``dated`` (parsed), ``standing`` (latest) and ``good`` (valid closes)."""
    return f"""{prefix}dated as (
        select * exclude (quote_date),
            try_strptime(quote_date[:-3] || '20' || quote_date[-2:], '%d-%b-%Y')::date as quote_day
        from {table}
        where regexp_full_match(quote_date, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}')
            and quote_day is not null
    ), {prefix}standing as (
        select * from {prefix}dated
        qualify row_number() over (partition by symbol, quote_day order by quote_id desc) = 1
    ), {prefix}good as (
        select symbol, quote_day, close_price from {prefix}standing
        where isfinite(close_price) and close_price > 0
    )"""


QUOTES_CTES = quote_ctes()


def to_cents_sql(amount: str) -> str:
    """Build SQL that converts an amount's shortest decimal representation to whole cents."""
    return f"try_cast(round(try_cast(({amount})::varchar as decimal(38, 18)) * 100) as bigint)"


YEAR_END_PRICES_CTE = f"""year_end as (
    select symbol,
        {to_cents_sql("arg_min(close_price, quote_day)")} as first_cents,
        {to_cents_sql("arg_max(close_price, quote_day)")} as last_cents
    from good where year(quote_day) = 2013 group by symbol
)"""

VALID_REQUESTS_CTE = f"""valid as (
    select request_id, len(stocks)::int as n, [s.symbol for s in stocks] as symbols,
        [{to_cents_sql("s.price")} for s in stocks] as prices,
        {to_cents_sql("cash")} as budget, {to_cents_sql("max_error")} as slack
    from invest_requests
    where isfinite(cash) and cash >= 0 and isfinite(max_error) and max_error >= 0 and n > 0
        and len([s for s in stocks if isfinite(s.price) and s.price >= 0.01]) = n
), positions as (
    select request_id, n, unnest(range(1, n + 1))::int as stock_no, unnest(symbols) as symbol,
        unnest(prices) as price, budget
    from valid
)"""
