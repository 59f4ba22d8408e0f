"""Default arguments shared by the named queries."""

from datetime import date

REPORT_DAY = date(2018, 6, 5)
LOCAL_ZONE = "America/St_Johns"
MAIN_TOPIC = "readings-main"
PRODUCTION_TOPICS = "readings-main,readings-edge"
