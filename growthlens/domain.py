"""Domain constants for the tracked products, shared by every report and job."""

from datetime import date

# The default reporting period. Anything that depends on it takes the date as a parameter.
PERIOD_START = date(2025, 11, 1)
REPORT_DATE = date(2026, 4, 30)

# Event names.
ACCOUNT_CREATED = "account_created"
ONBOARDING_STEP = "onboarding_step_completed"
SESSION_STARTED = "session_started"
MESSAGE_SENT = "message_sent"
FEATURE_USED = "feature_used"
SESSION_ENDED = "session_ended"

# Values of an onboarding event's `step_name` property.
PROFILE_SETUP = "profile_setup"
FIRST_MESSAGE = "first_message"

# The advanced features that a session can use.
FEATURES = ("code_generation", "image_input", "memory", "plugins", "file_upload")

# Experiment arms.
CONTROL = "control"
TREATMENT = "treatment"

# Plan, segment and session type values referenced by reports.
FREE_PLAN = "free"
POWER_USER = "power_user"
TASK_TRIAGER = "task_triager"
ACTIVE_SESSION = "active"

# At-risk and churn thresholds, in days without an active session.
AT_RISK_DAYS = 14
CHURNED_DAYS = 30
