"""Fleet domain constants: event names, statuses and reserved IDs."""

# Event names that devices send during normal operation.
REGULAR_EVENTS = (
    "openLink",
    "signIn",
    "readSensor",
    "pushReading",
    "setConfig",
    "keepAlive",
    "raiseFault",
    "retryLink",
    "reboot",
    "fetchFirmware",
    "closeLink",
)
OPEN_LINK_EVENT = "openLink"
FAULT_EVENT = "raiseFault"
RECOVERY_EVENTS = ("retryLink", "reboot")

# Statuses that devices report during normal operation.
REGULAR_STATUSES = ("online", "offline", "degraded", "sleeping", "updating")
ONLINE = "online"
OFFLINE = "offline"

# Service account that polls the whole fleet.
SERVICE_USERID = 1
# Placeholder IDs for unprovisioned devices, and IDs of the gateways shared by all users.
SHARED_DEVICEIDS = (-1, 0, 1, 2)
MAX_SHARED_DEVICEID = max(SHARED_DEVICEIDS)
