"""Call-segment layout and time-partition expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylytics.functions.text import col_

# The 89 fields of a call-segment line, in file order, with their declared
# types: INT, SMALLINT, or CHAR(n) given as ("char", n).
CALL_FIELDS: list[tuple[str, str | tuple[str, int]]] = (
    [(n, "int") for n in ["callid", "acwtime", "ansholdtime", "consulttime", "disptime", "duration"]]
    + [(n, ("char", 19)) for n in ["segstart", "segstart_utc", "segstop", "segstop_utc"]]
    + [(n, "int") for n in ["talktime", "netintime", "origholdtime", "queuetime", "ringtime"]]
    + [(n, ("char", 20)) for n in ["orig_attrib_id", "ans_attrib_id", "obs_attrib_id"]]
    + [(n, "smallint") for n in [
        "dispivector", "dispsplit", "firstivector", "split1", "split2", "split3", "tkgrp", "eqlocid",
        "origlocid", "anslocid", "obslocid", "uui_len", "assist", "audio", "conference", "da_queued",
        "holdabn", "malicious", "observingcall", "transferred", "agt_released", "acd", "call_disp",
        "disppriority", "held", "segment", "ansreason", "origreason", "dispsklevel", "event1", "event2",
        "event3", "event4", "event5", "event6", "event7", "event8", "event9"]]
    + [("ucid", ("char", 20)), ("dispvdn", ("char", 16)), ("eqloc", ("char", 9))]
    + [(n, ("char", 16)) for n in ["firstvdn", "origlogin", "anslogin", "lastobserver"]]
    + [(n, ("char", 24)) for n in ["dialed_num", "calling_pty"]]
    + [(n, ("char", 16)) for n in ["lastdigits", "lastcwc"]]
    + [("calling_ii", ("char", 2))]
    + [(n, ("char", 16)) for n in ["cwc1", "cwc2", "cwc3", "cwc4", "cwc5", "vdn2", "vdn3", "vdn4",
                                    "vdn5", "vdn6", "vdn7", "vdn8", "vdn9"]]
    + [("asai_uui", ("char", 96))]
    + [(n, "smallint") for n in ["interruptdel", "agentsurplus", "agentskilllevel", "prefskilllevel",
                                  "icrresent", "icrpullreason", "tba"]]
)

CALL_FIELD_NAMES = [n for n, _ in CALL_FIELDS]

# Text shape of a segment timestamp.
SEGMENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def time_partitions(ts_text: Column | str) -> dict[str, Column]:
    """Year and zero-padded month, day and hour of a 'yyyy-MM-dd HH:mm:ss'
    wall clock, read as a zone-less timestamp so the session zone cannot
    shift it."""
    ts = col_(ts_text).try_cast("timestamp_ntz")
    return {
        "year": F.year(ts).cast("string"),
        "month": F.lpad(F.month(ts).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(ts).cast("string"), 2, "0"),
        "hour": F.lpad(F.hour(ts).cast("string"), 2, "0"),
    }


def hour_of(ts_text: Column | str) -> Column:
    """'yyyy-MM-dd HH' hour label of segment time text."""
    return F.substring(col_(ts_text), 1, 13)


def valid_segment_time(ts_text: Column | str) -> Column:
    c = col_(ts_text)
    return c.rlike(SEGMENT_TIME) & c.try_cast("timestamp_ntz").isNotNull()
