"""SQL views for dashboards that always show what is stored now.

Each view is stored as SQL text over the folder of a table, and Spark lists
that folder whenever the view is read. So views are registered once: later
batches, compactions and expiry need no refresh, whichever job made them. In a
database of a shared metastore they serve every session, a BI tool's too.
"""

from __future__ import annotations

from apptally import schemas
from apptally.functions.sketches import LG_NOM_ENTRIES
from apptally.operators.sessions import KEY, OUTPUT
from apptally.sources.storage import Store

#: What each view returns; names in braces stand for the views of the stored tables.
REPORTS = {
    "events_view": """
        SELECT * EXCEPT (date, ym), date AS event_date,
               CAST(pmod(floor(unix_micros(event_time) / 3600000000), 24) AS INT) AS event_hour,
               CAST(weekday(date) + 1 AS INT) AS day_of_week,
               date_sub(date, dayofweek(date) - 1) AS event_week,
               trunc(date, 'month') AS event_month
        FROM {events}""",
    "v_daily_active_users": """
        SELECT date, app_id, platform,
               CAST(theta_sketch_estimate(theta_union_agg(active_users, {lg})) AS DOUBLE) AS active_users,
               sum(new_sessions) AS sessions, sum(total_events) AS total_events
        FROM {dau_agg}
        GROUP BY date, app_id, platform
        ORDER BY date DESC, app_id, platform""",
    "v_top_events": """
        SELECT date, app_id, event_name, sum(event_count) AS event_count,
               CAST(theta_sketch_estimate(theta_union_agg(unique_users, {lg})) AS DOUBLE) AS unique_users
        FROM {event_daily_agg}
        GROUP BY date, app_id, event_name
        ORDER BY event_count DESC, date DESC, app_id, event_name""",
    "v_acquisition": """
        SELECT date, app_id, utm_source, utm_medium, utm_campaign, count(*) AS events,
               CAST(theta_sketch_estimate(theta_sketch_agg(concat('u', session_id), {lg})) AS DOUBLE) AS sessions,
               CAST(theta_sketch_estimate(theta_sketch_agg(concat('u', user_id), {lg})) AS DOUBLE) AS users
        FROM {events}
        WHERE event_name = 'session_start'
        GROUP BY date, app_id, utm_source, utm_medium, utm_campaign
        ORDER BY date DESC, sessions DESC, app_id, utm_source, utm_medium, utm_campaign""",
    "v_retention_7d": """
        WITH active AS (SELECT DISTINCT user_id, app_id, date FROM {events} WHERE user_id <> ''),
             users AS (SELECT app_id, min(date) AS first_date, collect_set(date) AS days FROM active GROUP BY user_id, app_id),
             cohorts AS (SELECT first_date, app_id, count(*) AS cohort_size,
                                count_if(exists(days, d -> datediff(d, first_date) BETWEEN 1 AND 7)) AS retained_7d
                         FROM users GROUP BY first_date, app_id)
        SELECT *, rint(CAST(retained_7d AS DOUBLE) / cohort_size * 100.0D * 100.0D) / 100.0D AS retention_rate_7d
        FROM cohorts
        ORDER BY first_date DESC, app_id""",
    "latest_sessions": """
        SELECT latest.* FROM (
            SELECT max_by(struct({session_columns}), struct(ended_at IS NOT NULL, ended_at, seq, arrival)) AS latest
            FROM {sessions} GROUP BY {session_key})""",
}


def register_live_views(store: Store, database: str | None = None) -> list[str]:
    """Register a view of every stored table under its name, and the report views over them.

    Without a database they are temporary views of this session. With one, which
    must exist, they are kept in the catalog. A table may still be empty. The
    column ``ym`` (year * 100 + month) of a table's view limits which months are read.
    """
    kind, prefix = ("VIEW", f"`{database}`.") if database else ("TEMPORARY VIEW", "")
    names = {t: f"{prefix}`{t}`" for t in (*schemas.DATA_TABLES, *REPORTS)}
    for table in schemas.DATA_TABLES:
        store.write_schema(table)
        spec = schemas.STORED[table]
        columns = ", ".join(f"`{c}`" for c in (*spec.names, *(f.name for f in spec.hidden), "ym"))
        store.spark.sql(f"CREATE OR REPLACE {kind} {names[table]} AS SELECT {columns} FROM parquet.`{store.path(table)}`")
    values = names | {"lg": LG_NOM_ENTRIES, "session_columns": ", ".join(OUTPUT), "session_key": ", ".join(KEY)}
    for name, text in REPORTS.items():
        store.spark.sql(f"CREATE OR REPLACE {kind} {names[name]} AS {text.format(**values)}")
    return list(names)
