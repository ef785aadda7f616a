"""Default job dates, based on the November 2020 close calendar.

Jobs never read the system clock, so every run is reproducible. A scheduler passes its own dates.
"""

from datetime import date

from ledgercheck.functions.periods import Period, shards_between

RUN_DATE = date(2020, 11, 4)

WATCH_SEED_PERIOD = Period(date(2019, 1, 1), date(2020, 7, 10), closed=True)
FIRST_WATCH_RUN = date(2020, 10, 9)
LAST_WATCH_RUN = date(2020, 10, 15)

EXTRACT_PERIOD = Period(date(2020, 6, 1), date(2020, 6, 17))

STAGED_SHARDS = ("202009", "202010")
STAGED_SINCE = date(2020, 9, 20)

RECEIVABLES_MONTH = date(2020, 9, 1)

RETURN_FEE_PERIOD = Period(date(2020, 1, 1), date(2020, 1, 31), closed=True)
RETURN_FEE_SHARDS = tuple(shards_between(date(2020, 1, 1), date(2020, 9, 1)))
STATUS_CHECK_PERIOD = Period(date(2018, 8, 31), date(2020, 9, 20), closed=True)
CHARGE_CHECK_PERIOD = Period(date(2020, 1, 1), date(2020, 9, 30), closed=True)
CHARGE_CHECK_SHIPPING_METHOD = "FEDEXG-RETURN"

# The first month of each incremental header batch after the initial load.
HEADER_DELIVERY_STARTS = ("202010", "202011")

# Models are trained on data before this date and applied from this date onward.
TRAINING_END = date(2020, 10, 1)
