"""Building small message-log frames for tests."""

import datetime as dt
import json

from cardstream.schema import ENVELOPE

# A made-up base message for edge cases.
BASE = {
    "transaction_id": 1,
    "account_id": 1001,
    "amount": 25.5,
    "merchant": "merchant_0",
    "timestamp": "2024-01-01T10:00:00.123456",
    "location": "city_0",
    "transaction_type": "online",
}

T0 = dt.datetime(2024, 1, 1, 10, 0, 2, tzinfo=dt.timezone.utc)


def payload(**changes) -> bytes:
    record = {**BASE, **changes}
    for key, value in list(record.items()):
        if value is KeyError:
            del record[key]
    return json.dumps(record).encode()


def raw_text(text: str) -> bytes:
    return text.encode()


def messages(spark, values, partition=0, start=100):
    rows = [(partition, start + i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)
