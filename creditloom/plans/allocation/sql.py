"""DuckDB reference queries for the allocation inputs and the validation of historical lending."""

from creditloom.plans.sql import (
    LOANS,
    RISKY_STATUSES_SQL,
    count_where,
    try_parse_date,
    total,
)

_FUNDED_LOANS = f"""(
    SELECT *, grade_code AS segment, purpose_code AS purpose, state_code AS region FROM {LOANS}
    WHERE funded_amount > 0 AND int_rate IS NOT NULL AND grade_code || purpose_code || state_code IS NOT NULL
)"""

ALLOCATION_CUBE = f"""
    SELECT segment, purpose, region, count(*) AS loans, {total("funded_amount")} AS exposure, avg(int_rate) AS avg_rate,
           {count_where(f"status IN {RISKY_STATUSES_SQL}")} / count(*) AS risky_share,
           coalesce(sum(recoveries)::DOUBLE / nullif(sum(total_rec_prncp), 0)::DOUBLE, 0) AS recovery_rate,
           avg_rate / 100 - risky_share * (1 - recovery_rate) AS margin
    FROM {_FUNDED_LOANS} GROUP BY 1, 2, 3
"""

ALLOCATION_CHECK = f"""
    WITH cells AS ({ALLOCATION_CUBE}), plans AS (
        SELECT *, (SELECT sum(exposure) / 10 FROM cells) AS capital FROM cells JOIN (
            SELECT year({try_parse_date("application_date")})::INT AS year, segment, purpose, region, sum(funded_amount) AS x
            FROM {_FUNDED_LOANS} WHERE year IS NOT NULL GROUP BY ALL
        ) USING (segment, purpose, region)
    )
    SELECT *, actual <= bound AS satisfied FROM (
        SELECT year, 'quota' AS rule, region, sum(x)::DOUBLE AS actual, max(capital) / 10 AS bound
        FROM plans GROUP BY 1, 3
        UNION ALL SELECT year, 'budget', NULL, sum(x), max(capital) FROM plans GROUP BY 1
        UNION ALL SELECT year, 'risk', NULL, sum(x * risky_share) / sum(x), 0.14 FROM plans GROUP BY 1
        UNION ALL SELECT year, 'nonnegative', NULL, {count_where("x < 0")}, 0 FROM plans GROUP BY 1
        UNION ALL SELECT year, 'objective', NULL, sum(x * margin), NULL FROM plans GROUP BY 1
    )
"""
