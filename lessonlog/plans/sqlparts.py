"""SQL fragments shared by the DuckDB statements that state the jobs' results."""

from __future__ import annotations


def ip_number_sql(x: str) -> str:
    """Number of a strict dotted IPv4 text ``x``, else NULL."""
    parts = [f"try_cast(split_part({x}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{p} <= 255" for p in parts)
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') AND {ok} "
        f"THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END)"
    )


def utc_day_sql(t: str) -> str:
    """UTC calendar day (DATE) of epoch seconds ``t``."""
    return f"(DATE '1970-01-01' + CAST(floor({t} / 86400) AS INTEGER))"


def region_join_sql(alias: str, number: str, lang: str = "CN") -> str:
    """A LEFT JOIN of ``ip_ranges`` as ``alias`` on the range holding ``number``."""
    return f"LEFT JOIN ip_ranges {alias} ON {alias}.lang = '{lang}' AND {number} BETWEEN {alias}.ip_start AND {alias}.ip_end"


def order_messages_sql(topic: str = "user-behavior") -> str:
    """CTE body: order messages of a topic with (topic, part_id, msg_offset, t, ip, msg_time)."""
    return f"""
  SELECT topic, part_id, msg_offset, msg_time, f[9] AS ip,
    CASE WHEN regexp_full_match(f[17], '[0-9]+') THEN try_cast(f[17] AS BIGINT) END AS t
  FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM behavior_messages WHERE topic = '{topic}')
  WHERE len(f) = 17 AND f[16] = 'completeOrder'
"""


def order_counts_sql(topic: str = "user-behavior") -> str:
    """A query of (province, cnt, dt): order messages per UTC day and CN province."""
    return f"""
WITH o AS ({order_messages_sql(topic)}),
k AS (
  SELECT strftime({utc_day_sql('t')}, '%Y-%m-%d') AS dt, coalesce(r.region, '未知') AS province
  FROM o {region_join_sql('r', ip_number_sql('o.ip'))}
  WHERE t IS NOT NULL AND t <= 253402300799)
SELECT province, CAST(count(*) AS BIGINT) AS cnt, dt FROM k GROUP BY province, dt
"""
