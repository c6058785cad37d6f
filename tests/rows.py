"""Short ways to write warehouse rows. All names, ids and amounts here are made up for the tests."""

import uuid
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loanloom.sources.schemas import SCHEMAS

Row = dict[str, Any]

_row_numbers = count(1)


def credit(key: int, issued: str | None = "2025-07-10", **columns: Any) -> Row:
    """A credit of 1,000 whose number and customer ids equal its key, unless ``columns`` say otherwise."""
    ids = dict.fromkeys(
        ("credit_hub_id", "credit_id", "customer_hub_id", "customer_id"), key
    )
    terms = {
        "product_id": 1200,
        "disbursed_summ_lcy": 1000,
        "approved_period": 12,
        "branch_id": 1,
        "office_id": 101,
    }
    return ids | terms | {"disb_date": issued} | columns


def state(
    key: int,
    start: str | None,
    end: str | None = None,
    owed: float | None = 1000,
    days: int | None = 0,
    **columns: Any,
) -> Row:
    return {
        "state_id": next(_row_numbers),
        "credit_hub_id": key,
        "credit_id": key,
        "valid_from": start,
        "valid_to": end,
        "som_balance": owed,
        "percents_som": 0,
        "overdue_days": days,
        "overdue_mainsumm_days": days,
        "loaded_at": start or "2025-01-01",
    } | columns


def assignment(
    key: int,
    user: int | None,
    start: str | None,
    end: str | None = None,
    kind: int | None = 1,
) -> Row:
    return {
        "hub_id": key,
        "user_hub_id": user,
        "start_date": start,
        "end_date": end,
        "officer_type_id": kind,
    }


def instalment(key: int, due: str | None, principal: float | None = 100) -> Row:
    return {"hub_id": key, "pay_date": due, "main_summ": principal, "percents_summ": 10}


def reserve(
    key: int,
    month_end: str,
    kind: int | None = 1,
    amount: float | None = 10,
    **columns: Any,
) -> Row:
    row = {
        "credit_hub_id": key,
        "credit_id": key,
        "end_month": month_end,
        "reserve_type_id": kind,
    }
    return row | {"reserve_summ_n": amount} | columns


def line(text: str | None, exported_at: str = "2026-08-02") -> Row:
    return {
        "line_id": next(_row_numbers),
        "file_name": "states.csv",
        "exported_at": exported_at,
        "raw_line": text,
    }


def change(op: str, changed_at: str, changed: Row) -> Row:
    return {
        "change_id": next(_row_numbers),
        "op": op,
        "changed_at": changed_at,
    } | changed


def write_warehouse(folder: Path, **tables: list[Row]) -> Path:
    """Add one file with the given rows to each named table. Tables without any file get an empty one."""
    for name, layout in SCHEMAS.items():
        table_folder = folder / f"{name}.parquet"
        if name in tables or not table_folder.exists():
            table_folder.mkdir(parents=True, exist_ok=True)
            schema, rows = to_arrow_schema(layout), tables.get(name, [])
            columns = [
                [_coerce_value(row.get(field.name), field.type) for row in rows]
                for field in schema
            ]
            file = table_folder / f"{uuid.uuid4().hex}.parquet"
            pq.write_table(pa.table(columns, schema=schema), file, row_group_size=1000)
    return folder


def _coerce_value(value: Any, kind: pa.DataType) -> Any:
    if value is None:
        return None
    if pa.types.is_decimal(kind):
        return Decimal(str(value))
    if pa.types.is_date(kind):
        return date.fromisoformat(str(value))
    return datetime.fromisoformat(str(value)) if pa.types.is_timestamp(kind) else value
