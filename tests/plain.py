"""Row-by-row Python reference implementation of the library's logic, used to validate Spark results."""

import datetime
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq

from tidemark.schemas import CATEGORIES, FIELDS, MEASURES, NUMERIC_FIELDS

NOT_JSON = object()
WINDOW = datetime.timedelta(minutes=4)
EPOCH = datetime.datetime(1970, 1, 1)


def trim_text(text: str | None) -> str:
    return (text or "").strip(" \t\n\v\f\r")


def sanitize_text(text: str) -> str:
    entities = {
        "&": "&amp;",
        "<": "&lt;",
        ">": "&gt;",
        '"': "&quot;",
        "'": "&#x27;",
        "/": "&#x2F;",
    }
    return "".join(entities.get(char, char) for char in trim_text(text))


def decoded(data: bytes | None) -> str | None:
    return None if data is None else data.decode(errors="replace")


def parse_json(text: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(trim_text(text), parse_constant=reject_constant)
    except ValueError:
        return NOT_JSON


def parse_timestamp(value) -> datetime.datetime | None:
    text = value.get("time") if isinstance(value, dict) else None
    if not isinstance(text, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", text, re.ASCII
    ):
        return None
    try:
        return datetime.datetime(*map(int, re.findall(r"\d+", text[:-1] + "000")))
    except ValueError:
        return None


def parse_record(body) -> dict:
    def parse_field(name: str):
        value = body.get(name.replace("_", "-")) if isinstance(body, dict) else None
        if name in NUMERIC_FIELDS:
            return float(value) if type(value) in (int, float) else None
        return trim_text(value) or None if isinstance(value, str) else None

    return {name: parse_field(name) for name in FIELDS}


def is_complete(record: dict) -> bool:
    all_finite = all(
        record[name] is not None and math.isfinite(record[name]) for name in MEASURES
    )
    return (
        all_finite
        and all(record[name] for name in CATEGORIES)
        and record["label"] in ("low", "high")
    )


def get_complete_records(records: Iterable[dict]) -> list[dict]:
    cleaned = (
        record | {name: trim_text(record[name]) for name in (*CATEGORIES, "label")}
        for record in records
    )
    return list(filter(is_complete, cleaned))


def opened(log_row: dict) -> dict:
    """Decode a log row and add its parsed event time and record fields."""
    value = parse_json(decoded(log_row["msg_value"]))
    body = value.get("action") if isinstance(value, dict) else None
    return {
        **log_row,
        "msg_key": decoded(log_row["msg_key"]),
        "msg_value": decoded(log_row["msg_value"]),
        "is_object": isinstance(value, dict),
        "has_record": isinstance(body, dict),
        "event_time": parse_timestamp(value),
        **parse_record(body),
    }


def deduplicate_log_rows(log_rows: Iterable[dict]) -> list[dict]:
    return list(
        {
            (row["topic"], row["partition_no"], row["log_offset"]): row
            for row in log_rows
        }.values()
    )


def window_of(row: dict) -> tuple:
    start = row["event_time"] - (row["event_time"] - EPOCH) % WINDOW
    return row["msg_key"], start, start + WINDOW


def group_by(rows: Iterable[dict], key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def confusion_counts(
    pairs: Iterable[tuple[str, str]], pos_label: str = "high"
) -> tuple[int, int, int, int]:
    """Return (tp, fp, fn, tn) for the given (true label, predicted label) pairs."""
    counts = Counter(
        (label == pos_label, predicted == pos_label) for label, predicted in pairs
    )
    return (
        counts[True, True],
        counts[False, True],
        counts[True, False],
        counts[False, False],
    )


def accuracy(pairs: list[tuple[str, str]]) -> float:
    return sum(label == predicted for label, predicted in pairs) / len(pairs)


def weighted_f1(pairs: list[tuple[str, str]]) -> float:
    total = 0.0
    for label, support in Counter(label for label, _ in pairs).items():
        if tp := pairs.count((label, label)):
            precision = tp / sum(predicted == label for _, predicted in pairs)
            recall = tp / support
            total += support * 2 * precision * recall / (precision + recall)
    return total / len(pairs)


class ReferencePreprocessor:
    def __init__(self, records: list[dict]):
        self.values = {}
        for name in (*CATEGORIES, "label"):
            counts = Counter(record[name] for record in records)
            self.values[name] = sorted(sorted(counts), key=counts.get, reverse=True)
        for name in MEASURES:
            if len(distinct_values := {record[name] for record in records}) <= 4:
                self.values[name] = sorted(sorted(distinct_values), key=bool)
        self.labels = self.values.pop("label")

    def knows(self, record: dict) -> bool:
        return all(record[name] in values for name, values in self.values.items())

    def can_score(self, row: dict) -> bool:
        return bool(row["event_time"]) and is_complete(row) and self.knows(row)

    def features(self, record: dict) -> list[float]:
        one_hot = [
            float(record[name] == value)
            for name in CATEGORIES
            for value in self.values[name][:-1]
        ]
        return [float(record[name]) for name in MEASURES] + one_hot

    def recoded(self, record: dict) -> list[float]:
        indexes = {
            name: self.values[name].index(record[name])
            for name in MEASURES
            if name in self.values
        }
        return self.features(record | indexes)

    def normalised(self, record: dict) -> list[float]:
        vector = self.recoded(record)
        norm = sum(map(abs, vector)) or 1
        return [value / norm for value in vector]


class ReferenceModel:
    """Score records by traversing the trees of a saved Spark gradient-boosted model."""

    def __init__(self, preparation: ReferencePreprocessor, folder: str):
        self.preparation = preparation
        nodes = pq.read_table(f"{folder}/data").to_pylist()
        self.nodes = {
            (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in nodes
        }
        tree_metadata = sorted(
            tuple(row.values())
            for row in pq.read_table(f"{folder}/treesMetadata").to_pylist()
        )
        self.weights = [weight for _tree_id, _metadata, weight in tree_metadata]

    def probability(self, record: dict, num_trees: int | None = None) -> float:
        vector = self.preparation.normalised(record)
        margin = 0.0
        for tree_id, weight in enumerate(self.weights[:num_trees]):
            node = self.nodes[tree_id, 0]
            while node["leftChild"] >= 0:
                goes_left = (
                    vector[node["split"]["featureIndex"]]
                    <= node["split"]["leftCategoriesOrThreshold"][0]
                )
                node = self.nodes[
                    tree_id, node["leftChild" if goes_left else "rightChild"]
                ]
            margin += weight * node["prediction"]
        return 1 / (1 + math.exp(-2 * margin))

    def predict(self, record: dict) -> str:
        return self.preparation.labels[self.probability(record) > 0.5]

    def pairs(self, records: Iterable[dict]) -> list[tuple[str, str]]:
        return [(record["label"], self.predict(record)) for record in records]

    def sums(self, records: list[dict]) -> tuple[float, float, int]:
        """Return the sum of predicted label indexes, the number of correct predictions and the record count."""
        pairs = self.pairs(records)
        index_sum = sum(
            self.preparation.labels.index(predicted) for _, predicted in pairs
        )
        return (
            float(index_sum),
            float(sum(label == predicted for label, predicted in pairs)),
            len(pairs),
        )
