"""Category sets: the one or two grouping columns of a count request."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

# User-facing text for replies and reports.
INVALID_CATEGORY = "Invalid category"
CATEGORIES_PREFIX = "Aspects of Crimes! "
CALCULATED_PREFIX = "Performed counts for "
WRITE_CONFIRMATION_FORMAT = "%d records written for %s!"
NO_DATABASE_MESSAGE = "Nothing was saved: no database is configured"
NAME_SEPARATOR = " "
TITLE_SEPARATOR = " x "
LABEL_SEPARATOR = ", "
COUNT_SEPARATOR = ": "

MAX_CATEGORIES = 2

Request = str | Iterable[str]


class InvalidCategory(ValueError):
    """Raised when a request specifies an unknown column, no columns, or too many columns."""

    def __init__(self, detail: str) -> None:
        super().__init__(f"{INVALID_CATEGORY}: {detail}")


def validate_categories(names: Iterable[str], available: Collection[str]) -> None:
    """Raise :class:`InvalidCategory` unless every name has an exact, case-sensitive match in ``available``."""
    for name in names:
        if name not in available:
            raise InvalidCategory(f"{name!r} is not one of {list(available)}")


@dataclass(frozen=True, order=True)
class CategorySet:
    """The category names of a request, sorted so that equality is independent of request order."""

    names: tuple[str, ...]

    @classmethod
    def of(
        cls, request: Request, available: Collection[str] | None = None
    ) -> CategorySet:
        """Validate and normalize a request, checking it against the ``available`` columns if given."""
        names = [request] if isinstance(request, str) else list(request)
        if not 1 <= len(names) <= MAX_CATEGORIES or not all(
            isinstance(name, str) for name in names
        ):
            raise InvalidCategory(f"expected one or two names, got {names}")
        if available is not None:
            validate_categories(names, available)
        return cls(tuple(sorted(names)))

    def __iter__(self) -> Iterator[str]:
        return iter(self.names)

    @property
    def name(self) -> str:
        """The display name of the set."""
        return NAME_SEPARATOR.join(self.names)

    @property
    def table_name(self) -> str:
        """The SQL table that the set's counts are saved to."""
        return self.name.replace(" ", "_")

    @property
    def columns(self) -> list[str]:
        """The key column names in a result; a repeated category gets a ``_2`` suffix."""
        first, *others = self.names
        return [first, *(f"{name}_2" if name == first else name for name in others)]

    def free_name(self, candidate: str) -> str:
        """Return ``candidate``, appending ``_2`` until it collides with no key column (case-insensitive)."""
        reserved_names = {column.lower() for column in self.columns}
        while candidate.lower() in reserved_names:
            candidate += "_2"
        return candidate


def get_distinct_category_sets(
    requests: Iterable[Request], available: Collection[str] | None = None
) -> list[CategorySet]:
    """Return the distinct category sets in ``requests``, in order of first appearance."""
    return list(
        dict.fromkeys(CategorySet.of(request, available) for request in requests)
    )


def get_category_names(category_sets: Iterable[CategorySet]) -> list[str]:
    """Return the sorted, distinct category names across all sets."""
    return sorted({name for category_set in category_sets for name in category_set})


def format_categories(header: Iterable[str]) -> str:
    """Format the reply that lists a dataset's categories."""
    return CATEGORIES_PREFIX + LABEL_SEPARATOR.join(header)


def format_calculated_sets(category_sets: Iterable[CategorySet]) -> str:
    """Format the reply that lists the category sets counted so far."""
    return CALCULATED_PREFIX + LABEL_SEPARATOR.join(
        sorted(keys.name for keys in category_sets)
    )
