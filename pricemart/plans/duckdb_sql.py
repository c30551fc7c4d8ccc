"""The same results stated in DuckDB SQL over the input tables.

Each constant is a complete statement over views named like the input tables
(`fuel_obs`, `state_lookup`, ...). Tests run them in DuckDB and compare with
the Spark jobs, so every statement here is an independent definition of what
its job returns.
"""

from __future__ import annotations

_STRIP = "regexp_replace({c}, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g')"


def _strip(c: str) -> str:
    return _STRIP.format(c=c)


def _price(c: str) -> str:
    return f"try_cast(replace(nullif({_strip(c)}, ''), ',', '.') as decimal(10,3))"


_WINNER_ORDER = ", ".join(
    f"{c} desc nulls last"
    for c in [
        "ingested_at",
        "source_file",
        "sale_price",
        "purchase_price",
        "region_code",
        "state",
        "city",
        "station_name",
        "street",
        "street_number",
        "district",
        "postcode",
        "unit",
        "brand",
    ]
)

_KEY_NULL = "'_dbt_utils_surrogate_key_null_'"

STAGED_CTE = f"""
staged as (
  select
    {_strip('region_code')} as region_code,
    {_strip('state')} as state,
    upper({_strip("regexp_replace(city, '[ \\t\\n\\f\\r]+', ' ', 'g')")}) as city,
    {_strip('station_name')} as station_name,
    regexp_replace(coalesce(tax_id, ''), '[^0-9]', '', 'g') as tax_id,
    {_strip('street')} as street,
    {_strip('street_number')} as street_number,
    {_strip('district')} as district,
    {_strip('postcode')} as postcode,
    upper({_strip('product')}) as product,
    strptime({_strip('observed_on')}, '%d/%m/%Y')::date as observed_on,
    {_price('sale_price')} as sale_price,
    {_price('purchase_price')} as purchase_price,
    regexp_replace(regexp_replace(upper({_strip('unit')}), '[ \\t\\n\\f\\r]+', ' ', 'g'),
                   '[ \\t\\n\\f\\r]*/[ \\t\\n\\f\\r]*', ' / ', 'g') as unit,
    upper({_strip('brand')}) as brand,
    source_file,
    ingested_at
  from fuel_obs
)"""

WINNERS_CTE = f"""
ranked as (
  select *, row_number() over (partition by tax_id, product, observed_on order by {_WINNER_ORDER}) as rn
  from staged
),
winners as (select * exclude (rn) from ranked where rn = 1)"""

VALIDATED_CTE = f"""
validated as (
  select
    md5(concat_ws('-', coalesce(cast(tax_id as varchar), {_KEY_NULL}),
                       coalesce(cast(product as varchar), {_KEY_NULL}),
                       coalesce(cast(observed_on as varchar), {_KEY_NULL}))) as observation_id,
    *,
    (purchase_price is not null and purchase_price > 0) as has_margin,
    (purchase_price is not null and sale_price < purchase_price) as is_negative_margin
  from winners
  where sale_price is not null and sale_price > 0 and observed_on is not null and length(tax_id) = 14
)"""

LOCATED_CTE = f"""
located as (
  select v.*,
    md5(concat_ws('-', v.state, v.city)) as location_id,
    date_trunc('week', v.observed_on)::date as week,
    s.region,
    case when v.has_margin then (v.sale_price - v.purchase_price)::decimal(11,3) end as gross_margin,
    case when v.has_margin then
      round(((v.sale_price - v.purchase_price)::double / v.purchase_price::double) * 10000) / 10000 + 0.0 end
      as margin_ratio
  from validated v left join state_lookup s on v.state = s.state
  where v.state is not null and v.city is not null
)"""


def _q(expr: str, p: float) -> str:
    return f"(trunc(quantile_cont(cast(round({expr} * 1000) as bigint), {p}))::bigint * 0.001)::decimal(10,3)"


SUMMARY_CTE = f"""
grouped as (
  select week, state, region, product, count(*) as n_observations,
    {_q('sale_price', 0.5)} as median_price,
    {_q('sale_price', 0.25)} as p25_price,
    {_q('sale_price', 0.75)} as p75_price,
    min(sale_price) as min_price, max(sale_price) as max_price
  from located group by week, state, region, product
),
summary as (
  select *,
    case when prev > 0 then round(((median_price - prev)::double / prev::double) * 10000) / 10000 + 0.0 end
      as weekly_change
  from (select *, lag(median_price) over (partition by state, product order by week) as prev from grouped)
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "with " + ",".join(ctes) + "\n" + body


STAGE_OBSERVATIONS_SQL = with_ctes(STAGED_CTE, body="select * from staged")

VALIDATE_OBSERVATIONS_SQL = with_ctes(STAGED_CTE, WINNERS_CTE, VALIDATED_CTE, body="select * from validated")

DIM_LOCATION_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body=f"""
select md5(concat_ws('-', coalesce(l.state, {_KEY_NULL}), coalesce(l.city, {_KEY_NULL}))) as location_id,
       l.state, l.city, s.state_name, s.region
from (select distinct state, city from validated) l left join state_lookup s on l.state = s.state""",
)

DIM_PRODUCT_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body="""
select product, max(unit) as unit,
       case when product = 'GNV' then 'Gás veicular' else 'Combustíveis líquidos' end as category
from validated group by product""",
)

DIM_STATION_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body="""
select tax_id, station_name, street, street_number, district, postcode, city, state,
       brand as current_brand, observed_on as last_observed_on
from (select *, row_number() over (partition by tax_id order by observed_on desc, ingested_at desc,
                                   source_file desc, product desc) as rn from validated)
where rn = 1""",
)

FACT_PRICE_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body="""
select observation_id, tax_id, product,
       case when state is not null and city is not null then md5(concat_ws('-', state, city)) end as location_id,
       observed_on, brand, sale_price, purchase_price,
       case when has_margin then (sale_price - purchase_price)::decimal(11,3) end as gross_margin,
       case when has_margin then
         round(((sale_price - purchase_price)::double / purchase_price::double) * 10000) / 10000 + 0.0 end
         as margin_ratio,
       is_negative_margin, source_file, ingested_at
from validated""",
)

WEEKLY_SUMMARY_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    LOCATED_CTE,
    SUMMARY_CTE,
    body="""
select week, state, region, product, n_observations, median_price, p25_price, p75_price,
       min_price, max_price, weekly_change from summary""",
)


# ---------------------------------------------------------------- analyses

_BASE = (STAGED_CTE, WINNERS_CTE, VALIDATED_CTE, LOCATED_CTE)
_WITH_SUMMARY = _BASE + (SUMMARY_CTE,)

DIM_STATION_CTE = """
stations as (
  select tax_id, station_name, street, street_number, district, postcode, city, state,
         brand as current_brand, observed_on as last_observed_on
  from (select *, row_number() over (partition by tax_id order by observed_on desc, ingested_at desc,
                                     source_file desc, product desc) as rn from validated)
  where rn = 1
)"""

CITY_SUMMARY_CTE = f"""
city_summary as (
  select week, state, city, product, count(*) as n_observations,
    {_q('sale_price', 0.5)} as median_price, {_q('sale_price', 0.25)} as p25_price,
    {_q('sale_price', 0.75)} as p75_price, min(sale_price) as min_price, max(sale_price) as max_price
  from located group by week, state, city, product
)"""

CITY_WEEKLY_SUMMARY_SQL = with_ctes(*_BASE, CITY_SUMMARY_CTE, body="select * from city_summary")

MONTHLY_STATE_SUMMARY_SQL = with_ctes(
    *_BASE,
    body=f"""
select date_trunc('month', observed_on)::date as month, state, product, count(*) as n_observations,
       count(distinct tax_id) as n_stations, {_q('sale_price', 0.5)} as median_price,
       min(sale_price) as min_price, max(sale_price) as max_price
from located group by 1, 2, 3""",
)

DISTINCT_STATIONS_WEEKLY_SQL = with_ctes(
    *_BASE,
    body="""
select week, state, product, count(distinct tax_id) as n_stations, count(*) as n_observations
from located group by 1, 2, 3""",
)

WEEKLY_SUMMARY_ROLLUP_SQL = with_ctes(
    *_BASE,
    body=f"""
select week, product,
       case grouping(region, state) when 0 then 'state' when 1 then 'region' else 'country' end as level,
       region, state, count(*) as n_observations, {_q('sale_price', 0.5)} as median_price
from located
group by grouping sets ((week, product, region, state), (week, product, region), (week, product))""",
)

ETHANOL_GASOLINE_RATIO_SQL = with_ctes(
    *_WITH_SUMMARY,
    body="""
select e.week, e.state, e.median_price as ethanol_median, g.median_price as gasoline_median,
       case when g.median_price > 0 then
         round((e.median_price::double / g.median_price::double) * 10000) / 10000 + 0.0 end as ratio
from summary e join summary g on e.week = g.week and e.state = g.state
where e.product = 'ETANOL' and g.product = 'GASOLINA'""",
)

MOVING_MEDIAN_4W_SQL = with_ctes(
    *_WITH_SUMMARY,
    body="""
select s.week, s.state, s.product, count(*) as n_weeks_used, avg(p.median_price::double) as avg_median_4w
from summary s join summary p
  on p.state = s.state and p.product is not distinct from s.product
 and p.week between (s.week - interval 21 day)::date and s.week
group by s.week, s.state, s.product""",
)

YEAR_OVER_YEAR_CHANGE_SQL = with_ctes(
    *_WITH_SUMMARY,
    body="""
select s.week, s.state, s.product, s.median_price, p.median_price as prev_year_median,
       case when p.median_price > 0 then
         round(((s.median_price - p.median_price)::double / p.median_price::double) * 10000) / 10000 + 0.0
       end as yoy_change
from summary s join summary p
  on p.state = s.state and p.product is not distinct from s.product and p.week = (s.week - interval 364 day)::date""",
)

WEEKLY_CHANGE_CALENDAR_SQL = with_ctes(
    *_WITH_SUMMARY,
    body="""
select s.week, s.state, s.product, s.median_price, p.median_price as prev_week_median,
       case when p.median_price > 0 then
         round(((s.median_price - p.median_price)::double / p.median_price::double) * 10000) / 10000 + 0.0
       end as change_vs_prev_week
from summary s left join summary p
  on p.state = s.state and p.product is not distinct from s.product and p.week = (s.week - interval 7 day)::date""",
)

LATEST_SUMMARY_WEEKS_SQL = with_ctes(
    *_WITH_SUMMARY,
    body="""
select week, state, region, product, n_observations, median_price, p25_price, p75_price,
       min_price, max_price, weekly_change
from summary order by week desc, state asc nulls last, product asc nulls last limit 10""",
)

STATE_PRICE_RANKING_LATEST_WEEK_SQL = with_ctes(
    *_WITH_SUMMARY,
    body="""
select product, state, row_number() over (partition by product order by median_price, state) as rank,
       median_price, n_observations
from summary where week = (select max(week) from summary)""",
)

CHEAPEST_STATIONS_LATEST_WEEK_SQL = with_ctes(
    *_BASE,
    body="""
select state, city, product, rank, tax_id, price from (
  select *, row_number() over (partition by state, city, product order by price, tax_id) as rank
  from (select state, city, product, tax_id, min(sale_price) as price from located
        where week = date_trunc('week', (select max(observed_on) from located))::date
        group by 1, 2, 3, 4))
where rank <= 3""",
)

PRICE_DISPERSION_TOP_CITIES_SQL = with_ctes(
    *_BASE,
    CITY_SUMMARY_CTE,
    body="""
select week, product, rank, state, city, iqr, n_observations from (
  select *, row_number() over (partition by week, product order by iqr desc, state, city) as rank
  from (select *, (p75_price - p25_price)::decimal(10,3) as iqr from city_summary where n_observations >= 5))
where rank <= 5""",
)

RISING_PRICE_STREAKS_SQL = with_ctes(
    *_WITH_SUMMARY,
    body="""
, r as (
  select state, product, week, median_price, prev,
         (week - (row_number() over (partition by state, product order by week) * 7)::integer) as island
  from summary where weekly_change > 0
)
select state, product, min(week) as start_week, max(week) as end_week, count(*) as n_weeks,
       round(((arg_max(median_price, week) - arg_min(prev, week))::double / arg_min(prev, week)::double)
             * 10000) / 10000 + 0.0 as total_change
from r group by state, product, island having count(*) >= 3""".replace("\n, r as", ", r as", 1),
)

WEEKLY_PRICE_TREND_SQL = with_ctes(
    *_WITH_SUMMARY,
    body="""
select state, product, count(*) as n_weeks,
       regr_slope(median_price::double, (week - date '2024-01-01') / 7.0) as slope,
       regr_intercept(median_price::double, (week - date '2024-01-01') / 7.0) as intercept,
       regr_r2(median_price::double, (week - date '2024-01-01') / 7.0) as r2
from summary group by state, product having count(*) >= 8""",
)

STATION_PRICE_VS_MARKET_SQL = with_ctes(
    *_WITH_SUMMARY,
    body="""
select l.observation_id, l.tax_id, l.week, l.state, l.product, l.sale_price, s.median_price as market_median,
       (l.sale_price - s.median_price)::decimal(11,3) as diff,
       case when s.median_price > 0 then
         round(((l.sale_price - s.median_price)::double / s.median_price::double) * 10000) / 10000 + 0.0 end
         as rel_diff
from located l join summary s
  on l.week = s.week and l.state = s.state and l.product is not distinct from s.product""",
)

PRICE_OUTLIERS_WEEKLY_SQL = with_ctes(
    *_WITH_SUMMARY,
    body="""
select observation_id, tax_id, week, state, product, sale_price, p25_price, p75_price,
       case when sale_price < p25_price - 1.5 * (p75_price - p25_price) then 'low' else 'high' end as side
from (select l.observation_id, l.tax_id, l.week, l.state, l.product, l.sale_price, s.p25_price, s.p75_price
      from located l join summary s
        on l.week = s.week and l.state = s.state and l.product is not distinct from s.product)
where sale_price < p25_price - 1.5 * (p75_price - p25_price)
   or sale_price > p75_price + 1.5 * (p75_price - p25_price)""",
)

BRAND_PRICE_PREMIUM_SQL = with_ctes(
    *_BASE,
    body=f"""
, g as (
  select week, state, product, brand, count(*) as n_brand, {_q('sale_price', 0.5)} as brand_median
  from located group by 1, 2, 3, 4
)
select b.week, b.state, b.product, b.brand, b.n_brand, b.brand_median, u.brand_median as unbranded_median,
       (b.brand_median - u.brand_median)::decimal(11,3) as premium
from g b join g u on b.week = u.week and b.state = u.state and b.product is not distinct from u.product
where b.brand is not null and b.brand <> 'BRANCA' and u.brand = 'BRANCA'""".replace("\n, g as", ", g as", 1),
)

MARGIN_BY_BRAND_REGION_SQL = with_ctes(
    *_BASE,
    body="""
select region, brand, product, count(*) as n_with_margin, avg(gross_margin)::double as avg_gross_margin,
       avg(margin_ratio)::double as avg_margin_ratio,
       (count(*) filter (where is_negative_margin))::double / count(*) as negative_share
from located where gross_margin is not null group by 1, 2, 3""",
)

BRAND_SHARE_BY_STATE_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    DIM_STATION_CTE,
    body="""
select state, current_brand, count(*) as n_stations,
       count(*)::double / sum(count(*)) over (partition by state) as share
from stations group by 1, 2""",
)

STATION_ACTIVITY_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body="""
select tax_id, min(observed_on) as first_observed_on, max(observed_on) as last_observed_on,
       count(distinct observed_on) as n_days, count(distinct date_trunc('week', observed_on)) as n_weeks,
       count(distinct product) as n_products, count(*) as n_observations
from validated group by tax_id""",
)

STALE_STATIONS_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body="""
select tax_id, last_observed_on, days_since from (
  select tax_id, max(observed_on) as last_observed_on,
         ((select max(observed_on) from validated) - max(observed_on))::bigint as days_since
  from validated group by tax_id)
where days_since > 28""",
)

STATION_GROUPS_BY_COMPANY_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body="""
select substr(tax_id, 1, 8) as company_root, count(distinct tax_id) as n_stations,
       count(distinct state) as n_states,
       count(distinct case when state is not null and city is not null then [state, city] end) as n_locations,
       count(distinct brand) as n_brands, count(*) as n_observations
from validated group by 1""",
)

STATION_NAME_CHANGES_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body="""
select tax_id, observed_on as changed_on, old_name, new_name from (
  select tax_id, observed_on, new_name,
         lag(new_name) over (partition by tax_id order by observed_on) as old_name
  from (select tax_id, observed_on, max(station_name) as new_name from validated
        where station_name is not null group by 1, 2))
where old_name is not null and old_name <> new_name""",
)

STATION_BRAND_HISTORY_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body="""
, d as (select tax_id, observed_on, max(brand) as brand from validated where brand is not null group by 1, 2),
s as (select *, case when lag(brand) over (partition by tax_id order by observed_on) = brand then 0 else 1 end
              as st from d),
r as (select *, sum(st) over (partition by tax_id order by observed_on rows unbounded preceding) as run from s),
g as (select tax_id, run, min(observed_on) as valid_from, any_value(brand) as brand, max(observed_on) as valid_to,
             count(*) as n_days from r group by 1, 2)
select tax_id, valid_from, brand, valid_to, n_days,
       valid_from = max(valid_from) over (partition by tax_id) as is_current
from g""".replace("\n, d as", ", d as", 1),
)

MARGIN_COVERAGE_BY_FILE_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body="""
select source_file, count(*) as n_valid, count(*) filter (where has_margin) as n_with_margin,
       count(*) filter (where has_margin and is_negative_margin) as n_negative,
       (count(*) filter (where has_margin))::double / count(*) as margin_share
from validated group by source_file""",
)

EXCLUSION_BREAKDOWN_BY_FILE_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    body="""
, t as (select source_file, count(*) as staged_rows from staged group by 1),
w as (
  select source_file, count(*) as n_winners,
    count(*) filter (where not (sale_price is null or sale_price <= 0) and observed_on is not null
                     and length(tax_id) = 14) as kept,
    count(*) filter (where sale_price is null or sale_price <= 0) as bad_price,
    count(*) filter (where not (sale_price is null or sale_price <= 0) and observed_on is null) as bad_date,
    count(*) filter (where not (sale_price is null or sale_price <= 0) and observed_on is not null
                     and length(tax_id) <> 14) as bad_tax_id
  from winners group by 1)
select t.source_file, t.staged_rows, coalesce(w.kept, 0) as kept,
       t.staged_rows - coalesce(w.n_winners, 0) as superseded, coalesce(w.bad_price, 0) as bad_price,
       coalesce(w.bad_date, 0) as bad_date, coalesce(w.bad_tax_id, 0) as bad_tax_id
from t left join w on t.source_file = w.source_file""".replace("\n, t as", ", t as", 1),
)

TAX_ID_FORMAT_PROFILE_SQL = f"""
select source_file, format, count(*) as n_rows,
       count(*) filter (where length(regexp_replace(coalesce(tax_id, ''), '[^0-9]', '', 'g')) = 14)
         as n_valid_after_cleaning
from (select *, case
        when tax_id is null then 'missing'
        when regexp_full_match(tax_id, '[0-9]{{14}}') then 'bare'
        when regexp_full_match(tax_id, '[0-9]{{2}}\\.[0-9]{{3}}\\.[0-9]{{3}}/[0-9]{{4}}-[0-9]{{2}}') then 'masked'
        when regexp_full_match({_strip('tax_id')}, '[0-9]{{14}}')
          or regexp_full_match({_strip('tax_id')}, '[0-9]{{2}}\\.[0-9]{{3}}\\.[0-9]{{3}}/[0-9]{{4}}-[0-9]{{2}}')
          then 'padded'
        else 'other' end as format
      from fuel_obs)
group by 1, 2"""

WITHIN_FILE_CONFLICTS_SQL = with_ctes(
    STAGED_CTE,
    body="""
select source_file, tax_id, product, observed_on, count(*) as n_rows, count(distinct sale_price) as n_prices,
       min(sale_price) as min_price, max(sale_price) as max_price
from staged where tax_id is not null and product is not null and observed_on is not null
group by 1, 2, 3, 4 having count(distinct sale_price) >= 2""",
)

PRICE_CORRECTIONS_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body="""
select k.tax_id, k.product, k.observed_on, n_files, n_prices, min_price, max_price, v.sale_price as final_price
from (select tax_id, product, observed_on, count(distinct source_file) as n_files,
             count(distinct sale_price) as n_prices, min(sale_price) as min_price, max(sale_price) as max_price
      from staged where tax_id is not null and product is not null and observed_on is not null
      group by 1, 2, 3 having count(distinct source_file) >= 2 and count(distinct sale_price) >= 2) k
left join validated v on v.tax_id = k.tax_id and v.product = k.product and v.observed_on = k.observed_on""",
)

REPORT_LAG_BY_FILE_SQL = with_ctes(
    STAGED_CTE,
    body="""
select source_file, count(*) as n_first, max(lag)::bigint as max_lag_days, count(*) filter (where lag > 35) as n_late
from (select source_file, (ingested_at::date - observed_on) as lag from (
        select *, row_number() over (partition by tax_id, product, observed_on
                                     order by ingested_at, source_file) as rn
        from staged where observed_on is not null) where rn = 1)
group by 1""",
)

FILE_OVERLAP_MATRIX_SQL = with_ctes(
    STAGED_CTE,
    body="""
, k as (select distinct source_file, tax_id, product, observed_on from staged
        where tax_id is not null and product is not null and observed_on is not null)
select a.source_file as file_a, b.source_file as file_b, count(*) as shared_keys
from k a join k b on a.tax_id = b.tax_id and a.product = b.product and a.observed_on = b.observed_on
 and a.source_file < b.source_file
group by 1, 2""".replace("\n, k as", ", k as", 1),
)

SEARCH_CITY_VALUES_SQL = with_ctes(
    STAGED_CTE, body="select distinct city from staged where city like '%ÁGUAS%'"
)

UNIT_SPELLING_VARIANTS_SQL = with_ctes(
    STAGED_CTE,
    body="""
, g as (
  select upper(""" + _strip("product") + """) as product, unit as raw_unit, count(*) as n_rows from fuel_obs group by 1, 2
),
u as (select product, count(distinct unit) as n_units_for_product from staged group by 1)
select g.product, g.raw_unit,
       regexp_replace(regexp_replace(upper(""" + _strip("g.raw_unit") + """), '[ \\t\\n\\f\\r]+', ' ', 'g'),
                      '[ \\t\\n\\f\\r]*/[ \\t\\n\\f\\r]*', ' / ', 'g') as unit,
       g.n_rows, u.n_units_for_product
from g join u on g.product is not distinct from u.product""".replace("\n, g as", ", g as", 1),
)


# ---------------------------------------------------------------- checks

PRICE_RANGE_VIOLATIONS_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body="""
select observation_id, product, observed_on, sale_price from validated
where sale_price < 0.5 or sale_price > 25""",
)

NEGATIVE_MARGIN_SHARE_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body="""
, c as (select count(*) filter (where has_margin) as with_margin,
               count(*) filter (where has_margin and is_negative_margin) as negative from validated)
select with_margin, negative, round((negative::double / with_margin::double) * 10000) / 10000 + 0.0 as share
from c where with_margin > 0 and negative::double / with_margin::double > 0.05""".replace("\n, c as", ", c as", 1),
)

EXCLUSION_RATE_SQL = with_ctes(
    STAGED_CTE,
    WINNERS_CTE,
    VALIDATED_CTE,
    body="""
, c as (select (select count(*) from staged) as staged, (select count(*) from validated) as valid)
select staged, valid, staged - valid as excluded,
       round(((staged - valid)::double / staged::double) * 10000) / 10000 + 0.0 as rate
from c where staged > 0 and (staged - valid)::double / staged::double > 0.05""".replace("\n, c as", ", c as", 1),
)


# ---------------------------------------------------------------- market comparisons

CHAIN_PRICE_VS_MARKET_SQL = with_ctes(
    *_WITH_SUMMARY,
    body=f"""
, c as (select substr(tax_id, 1, 8) as company_root from located group by 1 having count(distinct tax_id) >= 1),
g as (
  select week, state, product, substr(tax_id, 1, 8) as company_root, count(*) as n_observations,
         count(distinct tax_id) as n_stations, {_q('sale_price', 0.5)} as chain_median
  from located where substr(tax_id, 1, 8) in (select company_root from c)
  group by 1, 2, 3, 4)
select g.week, g.state, g.product, g.company_root, g.n_observations, g.n_stations, g.chain_median,
       s.median_price as market_median, (g.chain_median - s.median_price)::decimal(11,3) as premium,
       case when s.median_price > 0 then
         round(((g.chain_median - s.median_price)::double / s.median_price::double) * 10000) / 10000 + 0.0 end
         as rel_premium
from g join summary s on g.week = s.week and g.state = s.state and g.product is not distinct from s.product""".replace(
        "\n, c as", ", c as", 1
    ),
)

INSPECTION_PRIORITY_BY_CITY_SQL = with_ctes(
    *_WITH_SUMMARY,
    body="""
, g as (
  select l.week, l.state, l.city, l.product, count(*) as n_observations,
         count(*) filter (where l.sale_price > s.p75_price + 1.5 * (s.p75_price - s.p25_price)) as n_high
  from located l join summary s
    on l.week = s.week and l.state = s.state and l.product is not distinct from s.product
  group by 1, 2, 3, 4)
select week, product,
       row_number() over (partition by week, product
                          order by n_high::double / n_observations desc, n_high desc, state, city) as rank,
       state, city, n_observations, n_high, n_high::double / n_observations as high_share
from g where n_high > 0""".replace("\n, g as", ", g as", 1),
)


# ---------------------------------------------------------------- bronze housekeeping

SWITCH_INGEST_MODE_SQL = """
select * from fuel_obs
where source_file not in (select source_file from ingest_ledger where mode <> 'real')"""

CHECK_SOURCE_FRESHNESS_SQL = """
with t as (select (select max(ingested_at) from fuel_obs) as newest_ingested_at,
                  (select max(landed_at) from landed_files) as now)
select newest_ingested_at, date_diff('second', newest_ingested_at, now) as age_seconds,
       case when date_diff('second', newest_ingested_at, now) > 120 * 86400 then 'error'
            when date_diff('second', newest_ingested_at, now) > 45 * 86400 then 'warn'
            else 'pass' end as status
from t"""

REGIONAL_PRICE_GAP_SQL = with_ctes(
    *_BASE,
    body=f"""
, g as (select week, product, region, {_q('sale_price', 0.5)} as median
        from located where region is not null group by 1, 2, 3),
r as (select *, row_number() over (partition by week, product order by median desc, region) as top,
             row_number() over (partition by week, product order by median, region) as bottom,
             count(*) over (partition by week, product) as n_regions from g)
select week, product, n_regions,
       max(case when top = 1 then region end) as top_region, max(case when top = 1 then median end) as top_median,
       max(case when bottom = 1 then region end) as bottom_region,
       max(case when bottom = 1 then median end) as bottom_median,
       (max(case when top = 1 then median end) - max(case when bottom = 1 then median end))::decimal(11,3) as gap
from r where n_regions >= 2 and (top = 1 or bottom = 1)
group by week, product, n_regions""".replace("\n, g as", ", g as", 1),
)

STATION_PRICE_POSITION_SQL = with_ctes(
    *_BASE,
    body="""
, p as (
  select tax_id, product,
         ((rank() over (partition by week, state, city, product order by sale_price) - 1)
          + 0.5 * count(*) over (partition by week, state, city, product, sale_price))::double
         / count(*) over (partition by week, state, city, product) as position
  from located)
select tax_id, product, count(*) as n_observations, avg(position) as avg_position from p group by 1, 2""".replace(
        "\n, p as", ", p as", 1
    ),
)

MATCHED_STATION_PRICE_INDEX_SQL = with_ctes(
    *_BASE,
    """
prices as (
  select week, state, product, tax_id, sum(sale_price)::double / count(*) as price
  from located group by all
),
weeks as (
  select week, state, product, count(*) as n_stations,
         lag(week) over (partition by state, product order by week) as previous
  from prices group by week, state, product
),
links as (
  select w.week, w.state, w.product, w.n_stations, count(b.price) as n_matched,
         coalesce(exp(avg(ln(a.price / b.price))), 1) as link
  from weeks w
  join prices a on a.week = w.week and a.state = w.state and a.product is not distinct from w.product
  left join prices b on b.week = w.previous and b.state = w.state and b.product is not distinct from w.product
                    and b.tax_id = a.tax_id
  group by all
)""",
    body="""
select *, 100 * exp(sum(ln(link)) over (partition by state, product order by week)) as price_index
from links""",
)

ATYPICAL_WEEKLY_MOVES_SQL = with_ctes(
    *_WITH_SUMMARY,
    """
moves as (
  select week, state, product, weekly_change, round(weekly_change * 10000)::bigint as move
  from summary where weekly_change is not null
),
history as (
  select a.week, a.state, a.product, a.weekly_change, a.move,
         quantile_cont(b.move, 0.25) as p25, quantile_cont(b.move, 0.75) as p75
  from moves a join moves b on b.state = a.state and b.product is not distinct from a.product and b.week < a.week
  group by all having count(*) >= 8
),
fences as (
  select *, p25 - 1.5 * (p75 - p25) as low, p75 + 1.5 * (p75 - p25) as high from history
),
judged as (
  select week, state, product, weekly_change,
         ((low * 8)::bigint * 0.0000125)::decimal(20,7) as low_fence,
         ((high * 8)::bigint * 0.0000125)::decimal(20,7) as high_fence,
         case when move < low then 'low' when move > high then 'high' end as side
  from fences
)""",
    body="""
select *, count(*) over (partition by week, product, side) as n_states
from judged where side is not null""",
)

# One summary for each load time, over all rows loaded until then.
WEEKLY_MEDIAN_SETTLING_SQL = with_ctes(
    STAGED_CTE,
    "loads as (select distinct ingested_at as load from fuel_obs)",
    f"""
ranked as (
  select l.load, s.*,
         row_number() over (partition by l.load, tax_id, product, observed_on order by {_WINNER_ORDER}) as rn
  from staged s join loads l on s.ingested_at <= l.load
)""",
    f"""
published as (
  select load, date_trunc('week', observed_on)::date as week, state, product, {_q('sale_price', 0.5)} as median_price
  from ranked
  where rn = 1 and sale_price > 0 and observed_on is not null and length(tax_id) = 14
    and state is not null and city is not null
  group by all
)""",
    """
filled as (
  select k.week, k.state, k.product, k.first_published, l.load, p.median_price
  from (select week, state, product, min(load) as first_published from published group by all) k
  join loads l on l.load >= k.first_published
  left join published p on p.week = k.week and p.state = k.state and p.product is not distinct from k.product
                       and p.load = l.load
)""",
    """
compared as (
  select *, load > first_published and median_price is distinct from
            lag(median_price) over (partition by week, state, product order by load) as changed
  from filled
)""",
    body="""
select week, state, product, first_published,
       max(median_price) filter (load = first_published) as first_median,
       count(*) filter (changed) as n_changes, max(load) filter (changed) as last_changed,
       max(median_price) filter (load = (select max(load) from loads)) as final_median
from compared group by week, state, product, first_published""",
)

_REMAINING = (
    STAGED_CTE.replace("from fuel_obs", "from fuel_obs where source_file <> (select source_file from withdrawn)"),
    WINNERS_CTE,
    VALIDATED_CTE,
)

# Facts over all rows against facts without the file that was loaded last.
WITHDRAW_SOURCE_FILE_SQL = with_ctes(
    "withdrawn as (select source_file from fuel_obs order by ingested_at desc, source_file desc limit 1)",
    f"before as ({VALIDATE_OBSERVATIONS_SQL})",
    f"after as ({with_ctes(*_REMAINING, body='select * from validated')})",
    body="""
select coalesce(b.observation_id, a.observation_id) as observation_id, coalesce(b.tax_id, a.tax_id) as tax_id,
       coalesce(b.product, a.product) as product, coalesce(b.observed_on, a.observed_on) as observed_on,
       case when a.observation_id is null then 'removed' when b.observation_id is null then 'added' else 'replaced' end
         as outcome,
       b.sale_price as old_price, a.sale_price as new_price, a.source_file as new_source_file
from before b full join after a on a.observation_id = b.observation_id
where b.source_file is distinct from a.source_file""",
)
