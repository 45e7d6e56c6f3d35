"""DuckDB SQL equivalents of the population queries."""

from tallyframe.sources.records_sql import COUNTY_ENTRIES_CTE, CENSUS_RECORDS_CTE

_WITH_CLAUSE = f"""with {CENSUS_RECORDS_CTE}, {COUNTY_ENTRIES_CTE},
totals as (select fips, year, sum(population)::bigint as population from records group by all),
steps as (
    select *, lag(year) over w as prev_year, lag(population) over w as previous,
        (population - previous) / nullif(previous, 0) as growth
    from totals window w as (partition by fips order by year)
),
since_reset as (
    select *,
        max(year) filter (previous is null or previous = 0 or year = base_year)
            over (partition by base_year, fips) as reset_year
    from steps, (values (1969), (2001)) bases (base_year)
),
cohort as (select * from records where year = 2011 and age between 20 and 40)
"""

SEX_RATIO = (
    "sum(if(is_male, population, 0)) / nullif(sum(if(is_male, 0, population)), 0)"
)


def share(group: str) -> str:
    """Return the SQL expression for a group's population share, aliased as ``<group>_share``."""
    return f"sum(if(is_{group}, population, 0)) / nullif(sum(population), 0) as {group}_share"


POPULATION_SUBTOTALS = f"""{_WITH_CLAUSE}
select *, row_number() over (order by year, sex) as sort_pos
from (
    select year, if(is_male, 'Male', 'Female') as sex, sum(population)::bigint as population
    from records group by all
    union all
    select year, 'ALL', sum(population)::bigint from records group by all)
"""

COUNTY_ENDPOINT_GROWTH = f"""{_WITH_CLAUSE},
ends as (
    select fips,
        first(population order by year) filter (population > 0 and year < 2011) as base,
        max(population) filter (year = 2011) as final
    from totals where year between 1969 and 2011 group by fips
)
select state, county, if(final is null, 0, (final - base) / base) as growth,
    rank() over (order by growth nulls last) as sort_rank
from ends join entries using (fips)
"""

COUNTY_STEADY_GROWTH = f"""{_WITH_CLAUSE},
measures as (
    select base_year, fips,
        (count(*) filter (year > reset_year and growth > 0))::int as upyears,
        avg(growth order by year) filter (year > reset_year and growth <> 0) as avg_rate
    from since_reset group by all
)
select base_year, state, county, upyears, avg_rate,
    rank() over (partition by base_year order by upyears, avg_rate nulls last) as steady_rank,
    rank() over (partition by base_year order by avg_rate nulls last) as average_rank
from measures join entries using (fips)
"""

COUNTY_SEX_RATIO = f"""{_WITH_CLAUSE}
select sexratio, state, county, rank() over (order by sexratio nulls last) as sort_rank
from (select fips, {SEX_RATIO} as sexratio from cohort group by fips) join entries using (fips)
"""

COUNTY_RACE_SHARE = f"""{_WITH_CLAUSE},
races as (
    select fips, if(is_white, 'white', 'black') as race, sum(population) as members
    from cohort where is_white or is_black group by all
),
everyone as (select fips, sum(population)::bigint as population from cohort group by fips)
select race, members / nullif(population, 0) as raceratio, population, state, county,
    rank() over (partition by race order by raceratio nulls last) as sort_rank
from races join everyone using (fips) join entries using (fips)
"""

COUNTY_DIVERSITY = f"""{_WITH_CLAUSE}
select *, white / nullif(black, 0) as white_black_ratio,
    1 - (white ** 2 + black ** 2 + other ** 2) / nullif(white + black + other, 0) ** 2 as diversity
from (
    select fips, year,
        sum(if(is_white, population, 0))::bigint as white,
        sum(if(is_black, population, 0))::bigint as black,
        sum(if(is_white or is_black, 0, population))::bigint as other
    from records group by all)
"""

COUNTY_YEARLY_GROWTH = (
    f"{_WITH_CLAUSE} select fips, year, population, prev_year, growth from steps"
)

COUNTY_BASELINE_INDEX = f"""{_WITH_CLAUSE}
select t.fips, t.year, t.population, min(b.year) as baseline_year,
    arg_min(b.population, b.year) as baseline, t.population / baseline as relative_size
from totals t left join totals b on b.fips = t.fips and b.year <= t.year and b.population > 0
group by t.fips, t.year, t.population
"""

COUNTY_RATES_SINCE_RESET = f"""{_WITH_CLAUSE}
select fips, reset_year, arg_max(population, year) as last_population,
    coalesce(list(growth order by year desc) filter (year > reset_year), []) as rates
from since_reset where base_year = 2001 group by all
"""

COUNTY_GROWTH_STREAKS = f"""{_WITH_CLAUSE},
numbered as (
    select *, count(*) filter (growth is null or growth <= 0)
        over (partition by fips order by year) as run
    from steps
),
runs as (select fips, run, (count(*) - 1)::int as length from numbered group by all)
select fips, arg_max(length, run) as current_streak, max(length) as longest_streak
from runs group by fips
"""

COUNTY_SHARE_OF_STATE = f"""{_WITH_CLAUSE}
select *, (sum(population) over (partition by year, state))::bigint as state_population,
    population / nullif(state_population, 0) as share
from (select year, state, fips, sum(population)::bigint as population from records group by all)
"""

STATE_COHORT_TRENDS = f"""{_WITH_CLAUSE}
select state, year, age, sum(population)::bigint as population, {SEX_RATIO} as sexratio,
    {share("white")}, {share("black")}, {share("hispanic")}
from records group by state, year, age
"""

COUNTY_LOOKUP_COVERAGE = f"""{_WITH_CLAUSE}
select fips, sum(record)::bigint as n_records, sum(entry)::bigint as n_entries,
    sum(people)::bigint as population,
    case when n_records = 0 then 'unused' when n_entries = 0 then 'unlisted'
        when n_entries = 1 then 'matched' else 'doubled' end as status
from (
    select fips, 1 as record, 0 as entry, population as people from records
    union all
    select fips, 0, 1, 0 from entries)
group by fips
"""

COUNTY_TREND_FORECAST = f"""{_WITH_CLAUSE},
training as (select fips, year, ln(nullif(population, 0)) as y from totals where year <= 2001),
fits as (
    select fips, count(y)::int as n_years, regr_slope(y, year) as slope,
        exp(regr_intercept(y, year) + slope * 2011) as forecast
    from training group by fips having n_years >= 3
)
select fits.*, population as actual
from fits left join totals on totals.fips = fits.fips and year = 2011
"""

COUNTY_GROWTH_POINTS = f"""{_WITH_CLAUSE},
living as (select * from totals where population > 0)
select fips, ln(b.population / a.population) as early_growth,
    ln(c.population / b.population) as late_growth
from living a join living b using (fips) join living c using (fips)
where a.year = 1969 and b.year = 1990 and c.year = 2011
"""

HEAD_COUNT_TRIPLES = f"""with {CENSUS_RECORDS_CTE},
numbers as materialized (select distinct population::bigint as n from records where n > 0)
select x.n as x, y.n as y, z.n as z
from numbers x, numbers y, numbers z where x.n * x.n + y.n * y.n = z.n * z.n
"""
