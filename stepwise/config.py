"""Column names of the tracking log and the event names that play each funnel role."""

from __future__ import annotations

from dataclasses import dataclass

# Columns of the tracking log.
EVENT_ID = "event_id"
VISITOR = "anonymous_id"
ACCOUNT = "user_id"
STEP = "event"
TS = "original_timestamp"
RECEIVED = "received_at"


@dataclass(frozen=True)
class Roles:
    """Event names of the seven roles of the test funnel.

    Names are matched exactly: a name that differs in case or spacing is just
    another event.
    """

    land: str = "viewed_test_landing_page"
    start: str = "attempted_starting_test"
    resume: str = "attempted_resuming_test"
    answer: str = "attempted_question"
    finish: str = "attempted_finishing_test"
    overview: str = "viewed_report_overview_slide"
    report: str = "viewed_full_report"

    def items(self) -> list[tuple[str, str]]:
        """(role, event name) pairs in funnel order."""
        return [
            ("land", self.land),
            ("start", self.start),
            ("resume", self.resume),
            ("answer", self.answer),
            ("finish", self.finish),
            ("overview", self.overview),
            ("report", self.report),
        ]

    def name_of(self, role: str) -> str:
        return getattr(self, role)

    @property
    def entry(self) -> tuple[str, str]:
        """Events that may open a visitor's history for it to count as new."""
        return (self.land, self.start)

    @property
    def stages(self) -> list[tuple[str, str]]:
        """The five funnel stages with the flag names they get in stage tables."""
        return [
            ("started", self.start),
            ("attempted_questions", self.answer),
            ("finished", self.finish),
            ("viewed_overview", self.overview),
            ("viewed_full_report", self.report),
        ]


DEFAULT_ROLES = Roles()

# Output names of the five stage sums in every funnel row.
FUNNEL_SUMS = [
    ("started", "started_count"),
    ("attempted_questions", "attempted_count"),
    ("finished", "finished_count"),
    ("viewed_overview", "overview_count"),
    ("viewed_full_report", "full_report_count"),
]

# Device classes by screen width in CSS pixels (upper bounds are inclusive).
PHONE_MAX_WIDTH = 768
TABLET_MAX_WIDTH = 1024
PHONE = "smart_phone"
TABLET = "tablet/smallpc"
PC = "pc"
