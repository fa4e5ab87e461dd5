"""Business rules shared by all jobs: which versions, events, pages and recommenders to include."""

from feedwright.days import MINUTE_MS

# Minimum app version whose events are trusted. Versions are compared lexicographically.
MIN_APP_VERSION = "1.0.7"

# Reported recommenders, in report order, and the labels for total and unattributed traffic.
ALGORITHMS = ("v_ctr2", "v_lr_v1", "welfare_v1", "cartoon_v1", "animation_v1")
WHOLE_APP = "app"
UNKNOWN_ALGORITHM = "unk"

# Event types as emitted by the app.
EXPOSURE_EVENTS = ("content_exposure", "channel_item_exposure")
CLICK_EVENT = "content_click"
STAY_EVENT = "page_stay_time"
APPROVAL_EVENTS = ("content_like", "content_collect")
SHARE_EVENT = "content_share"
EXPOSURES_AND_CLICKS = (*EXPOSURE_EVENTS, CLICK_EVENT)

# Pages whose dwell time is reported.
STAY_PAGES = ("page_main_command", "Page_video_details", "Page_graphic_details")

# Event timestamps before this cutoff (2017-11-09 16:00 UTC) come from incorrect device clocks.
EARLIEST_EVENT_MS = 1510243200000

# An item remains recommendable for this many months after its latest update was received.
ITEM_HISTORY_MONTHS = 3

# Attribution window from exposure to click, and the inactivity timeout that ends a session.
CLICK_WINDOW_MS = 30 * MINUTE_MS
VISIT_GAP_MS = 30 * MINUTE_MS

# Defaults for the built-in queries: the job date and the first day held out from training.
DEFAULT_JOB_DATE = 20240609
DEFAULT_HOLDOUT_DATE = 20240606
