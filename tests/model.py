"""Row-at-a-time Python statements of the pipeline rules, used only to check the Spark jobs.

They follow the JavaScript semantics of the email services directly (JSON.parse,
truthiness, regular expressions, HMAC), so they share no code with the
Spark expressions they check.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import hmac
import json
import re

_ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?", re.ASCII)
_UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", re.ASCII | re.IGNORECASE)
_MISSING = object()


def _reject_constant(name):
    raise ValueError(name)


def strict_parse(text):
    """(ok, value) as JSON.parse would give; NaN and Infinity are not JSON."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def truthy(v) -> bool:
    if v is _MISSING or v is None or v is False:
        return False
    if isinstance(v, bool):
        return True
    if isinstance(v, (int, float)):
        return v != 0
    if isinstance(v, str):
        return v != ""
    return True


def text(v):
    if v is _MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def event_time(s):
    if not isinstance(s, str) or not _ISO.fullmatch(s):
        return None
    try:
        t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def message_fields(body):
    ok, v = strict_parse(body)
    parsed = ok and v is not None
    fields = {}
    for name in ("resendEmailId", "webhookReceivedAt", "eventType"):
        fields[name] = v.get(name, _MISSING) if parsed and isinstance(v, dict) else _MISSING
    return parsed, fields


def message_outcome(body):
    """(outcome, resendEmailId, webhookReceivedAt instant, eventType) of one message."""
    parsed, f = message_fields(body)
    if not parsed:
        return "parse_error", None, None, None
    if not all(truthy(f[k]) for k in f):
        return "missing_properties", None, None, None
    t = event_time(text(f["webhookReceivedAt"]))
    if t is None:
        return "invalid_timestamp", None, None, None
    return "stored", text(f["resendEmailId"]), t, text(f["eventType"])


def status_lookup(status_rows):
    best = {}
    for sid, name in status_rows:
        if name is not None and (name not in best or sid < best[name]):
            best[name] = sid
    return best


def signing_key(secret: str) -> bytes:
    return base64.b64decode(secret[len("whsec_"):] if secret.startswith("whsec_") else secret)


def header(headers, name):
    value = None
    for k, v in (headers or {}).items() if isinstance(headers, dict) else (headers or []):
        if v and k.lower() == name:
            value = v
    return value


def verified(headers, body, received_at: dt.datetime, secret: str, tolerance=300) -> bool:
    if isinstance(headers, dict):
        headers = list(headers.items())
    mid, ts, sig = header(headers, "svix-id"), header(headers, "svix-timestamp"), header(headers, "svix-signature")
    if mid is None or ts is None or sig is None or body is None:
        return False
    if not re.fullmatch(r"[0-9]+", ts, re.ASCII):
        return False
    now = received_at.replace(tzinfo=dt.timezone.utc).timestamp()
    if now - int(ts) > tolerance or int(ts) - now > tolerance:
        return False
    mac = hmac.new(signing_key(secret), f"{mid}.{ts}.{body}".encode(), hashlib.sha256).digest()
    expected = "v1," + base64.b64encode(mac).decode()
    return any(entry == expected for entry in sig.split(" "))


def webhook_outcome(headers, body, received_at, secret):
    """(statusCode, reason, eventType, resendEmailId, webhookReceivedAt, message) of one delivery."""
    if not verified(headers, body, received_at, secret):
        return 403, "invalid_signature", None, None, None, None
    ok, v = strict_parse(body)
    if not ok:
        return 500, "bad_json", None, None, None, None
    if not isinstance(v, dict) or not isinstance(v.get("type"), str):
        return 500, "bad_type", None, None, None, None
    if v.get("data") is None:
        return 500, "no_data", None, None, None, None
    event_type = v["type"][len("email."):] if v["type"].startswith("email.") else v["type"]
    data = v["data"]
    email_id = data.get("email_id", _MISSING) if isinstance(data, dict) else _MISSING
    created = data.get("created_at", _MISSING) if isinstance(data, dict) else _MISSING
    msg = {}
    for key, value in (("resendEmailId", email_id), ("webhookReceivedAt", created), ("eventType", event_type)):
        if value is not _MISSING and value is not None:
            msg[key] = value
    return 200, None, event_type, text(email_id), text(created), json.dumps(msg, separators=(",", ":"), ensure_ascii=False)


def path_token(path):
    if path is None:
        return None
    m = re.search(r"/unsubscribe/", path, re.IGNORECASE | re.ASCII)
    if not m:
        return None
    rest = path[m.end():]
    if rest == "" or any(c in rest for c in "\n\r\u2028\u2029"):
        return None
    return rest


def resolve_token(path_params, raw_path, query_params, body, message_id):
    """(route, token, badBody) of one unsubscribe request."""
    p = (path_params or {}).get("messageId")
    if p:
        return "path_parameter", p, False
    if raw_path:
        return "raw_path", path_token(raw_path), False
    q = (query_params or {}).get("messageId")
    if q:
        return "query_string", q, False
    if body:
        ok, v = strict_parse(body)
        if not ok or v is None:
            return "body", None, True
        t = v.get("messageId", _MISSING) if isinstance(v, dict) else _MISSING
        return "body", (text(t) if truthy(t) else None), False
    if message_id:
        return "message_id", message_id, False
    return None, None, False


def valid_uuid(token) -> bool:
    return token is not None and _UUID.fullmatch(token) is not None
