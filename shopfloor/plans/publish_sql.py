"""Check SQL (DuckDB dialect) for the stored-table checks, used to test them."""

from __future__ import annotations

from shopfloor.operators.cleaning_sql import with_cleaned
from shopfloor.sources.schemas import INTEGER_COLUMNS, MAX_TEXT_LENGTH, PRIMARY_KEYS, TABLE_NAMES, text_columns


def _rule_counts() -> str:
    parts = []
    for name in TABLE_NAMES:
        rel = f"clean_{name}"
        for col in INTEGER_COLUMNS[name]:
            parts.append(
                f"SELECT '{name}' AS table_name, 'not_null' AS rule, '{col}' AS column_name, "
                f"count(*) FILTER (WHERE {col} IS NULL) AS violations FROM {rel}"
            )
        for col in text_columns(name):
            parts.append(
                f"SELECT '{name}', 'max_length', '{col}', "
                f"count(*) FILTER (WHERE length({col}) > {MAX_TEXT_LENGTH}) FROM {rel}"
            )
        if name in PRIMARY_KEYS:
            key = PRIMARY_KEYS[name]
            parts.append(
                f"SELECT '{name}', 'key_unique', '{key}', COALESCE(sum(n), 0) FROM "
                f"(SELECT {key}, count(*) AS n FROM {rel} GROUP BY {key} HAVING count(*) > 1)"
            )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE violations > 0"


CONSTRAINT_VIOLATIONS_SQL = with_cleaned(_rule_counts())


def _held_condition(name: str) -> str:
    conds = [f"{col} IS NULL" for col in INTEGER_COLUMNS[name]]
    conds += [f"COALESCE(length({col}) > {MAX_TEXT_LENGTH}, false)" for col in text_columns(name)]
    if name in PRIMARY_KEYS:
        key = PRIMARY_KEYS[name]
        conds.append(f"{key} IN (SELECT {key} FROM clean_{name} GROUP BY {key} HAVING count(*) > 1)")
    return " OR ".join(conds) if conds else "false"


PUBLISH_TABLES_SQL = with_cleaned(
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE NOT ({_held_condition(name)})) AS rows_written, "
        f"count(*) FILTER (WHERE {_held_condition(name)}) AS rows_held FROM clean_{name}"
        for name in TABLE_NAMES
    )
)


def _report_rows() -> str:
    from shopfloor.plans import reports_sql

    parts = []
    for name in (
        "sales_percentage", "customer_gender", "currency_sales", "total_quantity_sold",
        "category_total_sales", "total_profit", "country_state_total_sales", "sales_per_sqm",
        "store_location_sales", "age_group",
    ):
        statement = getattr(reports_sql, f"{name.upper()}_SQL")
        parts.append(f"SELECT '{name}' AS report_name, true AS stored, (SELECT count(*) FROM ({statement})) AS rows")
    return "\nUNION ALL\n".join(parts)


PUBLISH_REPORTS_SQL = _report_rows()
