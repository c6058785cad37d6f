"""Russian translations of the dashboard's column headers and labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Dashboard header for each mart column.
HEADERS = {
    "customer_id": "ID клиента",
    "credit_id": "ID кредита",
    "product_id": "ID продукта",
    "disbursed_amount": "Сумма кредита",
    "approved_period": "Срок кредита (мес.)",
    "disb_date": "Дата выдачи",
    "closed_same_day": "Закрытие кредита в день выдачи",
    "client_status": "Статус клиента",
    "officer_fullname": "Кредитный специалист",
    "branch_id": "ID филиала",
    "office_id": "ID отделения",
    "snapshot_date": "Дата среза",
    "principal_balance": "Остаток по ОД",
    "interest_balance": "Остаток по процентам",
    "overdue_days": "Кол-во дней просрочки",
    "repayment_flag": "Погашения по просроченному кредиту",
    "officer_name": "Сотрудник",
    "officer_type": "Тип сотрудника",
    "reserve_type_name": "Классификация РППУ",
    "reserve_category": "Категория классификации",
    "reserve_principal": "РППУ по ОД",
    "reserve_interest": "РППУ по процентам",
    "reserve_reason": "Основание для РППУ",
    "end_month": "Дата РППУ",
    "first_pay_date": "Дата первого платежа по графику",
    "fpd": "FPD",
    "disb_month": "Месяц выдачи",
    "month_end": "Дата среза",
    "mob": "Возраст кредита MOB",
    "principal_balance_eom": "Остаток ОД на конец месяца",
    "overdue_days_eom": "Дни просрочки на конец месяца",
    "overdue_balance_eom": "Просроченный ОД на конец месяца",
    "previous_bucket": "Предыдущий бакет",
    "current_bucket": "Текущий бакет",
}

# Per-mart header overrides.
MART_HEADERS = {"roll_rate": {"principal_balance": "Остаток ОД"}}

# Dashboard translation for each label.
LABELS = {
    "new": "Новый",
    "repeat": "Повторный",
    "yes": "Да",
    "no": "Нет",
    "none": "Просрочки нет",
    "specialist": "КС",
    "lawyer": "Юрист",
    "collector": "Коллектор",
    "classified": "Классифицированные активы",
    "unclassified": "Неклассифицированные активы",
}

# Categorical columns to translate. Free text is never translated, even if it matches a label.
LABEL_COLUMNS = (
    "client_status",
    "closed_same_day",
    "repayment_flag",
    "officer_type",
    "reserve_category",
    "fpd",
)


def label_columns(columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` that hold categorical labels."""
    return [name for name in columns if name in LABEL_COLUMNS]


def translate_to_russian(df: DataFrame, mart_name: str) -> DataFrame:
    """Translate a mart's labels and column headers to Russian."""
    headers = HEADERS | MART_HEADERS.get(mart_name, {})
    translated = df.replace(LABELS, subset=label_columns(df.columns))
    return translated.toDF(*[headers[name] for name in df.columns])
