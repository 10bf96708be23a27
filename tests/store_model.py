"""Pure Python reference implementation of the name and sanction logic for the stored tables."""

import functools
import re
from datetime import date

from tests.feed_model import clean, get_feed_model, subject_key
from tests.support import AttrDict

REPORT_DATE = date(2025, 3, 1)


def normalize_name(text: str | None) -> str | None:
    return clean((text or "").lower())


def words(text: str | None) -> list[str]:
    return sorted(re.findall(r"[^\W_]+", (text or "").lower()))


def full_name(name: AttrDict) -> str | None:
    if name.subject_type != "PERSON":
        return clean(name.entity_name)
    return clean(f"{name.first_name or ''} {name.surname or ''}") or clean(
        name.single_string_name
    )


def covers_report_date(start: date | None, end: date | None) -> bool:
    return (start or date.min) <= REPORT_DATE <= (end or date.max)


@functools.cache
def listed(data_dir: str) -> set:
    model = get_feed_model(data_dir)
    return model.stored.keys() & {
        subject_key(fact)
        for fact in model.facts("sanction")
        if covers_report_date(fact.start_date, fact.end_date)
    }


def listed_names(data_dir: str) -> list[AttrDict]:
    return [
        name
        for name in get_feed_model(data_dir).table("subject_names")
        if subject_key(name) in listed(data_dir)
    ]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]
