"""Subcommand registry. Each function's parameters become CLI flags, and its docstring becomes the help text."""

from feedloom.commands import files, reports, streams, upkeep

COMMANDS = {
    "split": files.split,
    "catch-up": files.catch_up,
    "backfill": files.backfill,
    "entities": files.entities,
    "count-files": files.count_files,
    "land": files.land,
    "ingest": streams.ingest,
    "count": streams.count,
    "count-closed": streams.count_closed,
    "count-author-kinds": streams.count_author_kinds,
    "snapshot": streams.snapshot,
    "dedupe": streams.dedupe,
    "sessions": streams.sessions,
    "alerts": streams.alerts,
    "match": streams.match,
    "trends": streams.trends,
    "monitor": streams.monitor,
    "tail": streams.tail,
    "follow": streams.show,
    "copy": upkeep.copy,
    "compact": upkeep.compact,
    "archive": upkeep.archive,
    "expire": upkeep.expire,
    "merge": upkeep.merge,
    "update-profiles": upkeep.update_profiles,
    "update-counters": upkeep.update_counters,
    "update-totals": upkeep.update_totals,
    "profile-history": upkeep.profile_history,
    "recover-authors": upkeep.recover_authors,
    "republish": upkeep.republish,
    "repair": upkeep.repair,
    "preview": reports.preview,
    "check": reports.check,
    "count-stored": reports.count_stored,
    "verify-copy": reports.verify_copy,
    "current": reports.current,
    "plans": reports.plans,
    "report": reports.report,
}
