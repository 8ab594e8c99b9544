"""Builders of small raw extracts for tests."""

from ledgerlight.schema import RAW_COLUMNS, RAW_SCHEMA


def raw_frame(spark, rows):
    """rows: dicts with any raw fields; SourceLine and RowNumber default to the position."""
    out = []
    for i, r in enumerate(rows):
        full = {c: None for c in RAW_COLUMNS}
        full["SourceLine"] = i + 1
        full["RowNumber"] = i + 1
        full.update(r)
        out.append(tuple(full[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(out, RAW_SCHEMA)


def customer(cid, **fields):
    base = {
        "CustomerId": cid, "Surname": "Name", "CreditScore": "650.0", "Geography": "France", "Gender": "Male",
        "Age": "40", "Tenure": "3", "Balance": "1000.0", "NumOfProducts": "1", "HasCrCard": "1",
        "IsActiveMember": "1", "EstimatedSalary": "50000.0", "Exited": "0",
    }
    base.update(fields)
    return base


def priced(**fields):
    """One priced customer with some fields set, as a row of ENRICHED_SCHEMA."""
    base = {
        "CustomerId": 1, "Surname": "Name", "CreditScore": 650.0, "Geography": "France", "Gender": "Male", "Age": 40, "Tenure": 3,
        "Balance": 1.0, "NumOfProducts": 1, "HasCrCard": 1, "IsActiveMember": 1, "EstimatedSalary": 5.0, "Exited": 0,
        "ValueSegment": "Low-Value", "LifeStageSegment": "Established", "HighRiskChurn": False, "PremiumCustomer": False,
        "EstimatedAnnualRevenue": 9.0,
    }
    return tuple((base | fields).values())
