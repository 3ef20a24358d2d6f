"""A one-request-at-a-time model of the account service, used to check
the batch jobs.  It follows the documented rules directly, with plain
Python dictionaries as the table."""

from __future__ import annotations

import hashlib
import hmac
import json

MALFORMED = (400, "Malformed JSON")
INVALID = (500, "Invalid request")
NOT_FOUND = (404, "User not found")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def decode(body):
    """The body as a dict, or None when it is not a strict JSON object."""
    if body is None:
        return None
    try:
        value = json.loads(body, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def text(value):
    """A JSON value as the jobs read it: strings as they are, others as JSON text."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def matches(stored, password):
    if stored is None or password is None:
        return False
    parts = stored.split("$", 2)
    if len(parts) != 3 or parts[0] != "sha256":
        return False
    digest = hmac.new(parts[1].encode(), password.encode(), hashlib.sha256).hexdigest()
    return digest == parts[2]


def register(users, requests, next_id=None):
    """users: {id: (username, email, password)}; requests: [(seq, body)] in any order."""
    names = {u[0] for u in users.values()}
    emails = {u[1] for u in users.values()}
    next_id = next_id or max(users, default=0) + 1
    out = {}
    for seq, body in sorted(requests):
        d = decode(body)
        if d is None:
            out[seq] = (*MALFORMED, None)
            continue
        if "username" not in d or "email" not in d:
            out[seq] = (*INVALID, None)
            continue
        u, e = text(d["username"]), text(d["email"])
        if (u is not None and u in names) or (e is not None and e in emails):
            out[seq] = (400, "Username or email already exists", None)
            continue
        p = text(d.get("password"))
        if "password" not in d or u is None or e is None or p is None:
            out[seq] = (*INVALID, None)
            continue
        names.add(u)
        emails.add(e)
        users[next_id] = (u, e, p)
        out[seq] = (200, "User registered successfully!", next_id)
        next_id += 1
    return out


def update(users, requests):
    """requests: [(seq, user_id, body)]."""
    out = {}
    for seq, uid, body in sorted(requests, key=lambda r: r[0]):
        d = decode(body)
        if d is None:
            out[seq] = (*MALFORMED, uid)
            continue
        if uid not in users:
            out[seq] = (*NOT_FOUND, uid)
            continue
        if ("username" in d and d["username"] is None) or ("email" in d and d["email"] is None):
            out[seq] = (*INVALID, uid)
            continue
        name, email, pw = users[uid]
        if "email" in d:
            e = text(d["email"])
            if any(other != uid and v[1] == e for other, v in users.items()):
                out[seq] = (400, "Email already in use", uid)
                continue
            email = e
        if "username" in d:
            name = text(d["username"])
        users[uid] = (name, email, pw)
        out[seq] = (200, "User updated successfully!", uid)
    return out


def delete(users, requests):
    out = {}
    for seq, uid in sorted(requests, key=lambda r: r[0]):
        if uid is not None and uid in users:
            del users[uid]
            out[seq] = (200, "User deleted successfully!", uid)
        else:
            out[seq] = (*NOT_FOUND, uid)
    return out


def change_password(users, requests):
    """Passwords become plain text markers ('plain', p) once changed."""
    out = {}
    for seq, uid, body in sorted(requests, key=lambda r: r[0]):
        d = decode(body)
        if d is None:
            out[seq] = (*MALFORMED, uid)
            continue
        if uid not in users:
            out[seq] = (*NOT_FOUND, uid)
            continue
        old = text(d.get("old_password"))
        if old is None:
            out[seq] = (*INVALID, uid)
            continue
        name, email, pw = users[uid]
        ok = (old == pw[1]) if isinstance(pw, tuple) else matches(pw, old)
        if not ok:
            out[seq] = (401, "Old password is incorrect", uid)
            continue
        new = text(d.get("new_password"))
        if new is None:
            out[seq] = (*INVALID, uid)
            continue
        users[uid] = (name, email, ("plain", new))
        out[seq] = (200, "Password changed successfully!", uid)
    return out


def login(users, requests):
    """requests: [(seq, body)]; users unchanged."""
    out = {}
    by_email = {}
    for uid in sorted(users):
        by_email.setdefault(users[uid][1], uid)
    for seq, body in requests:
        d = decode(body)
        if d is None:
            out[seq] = (*MALFORMED, None)
            continue
        if "email" not in d:
            out[seq] = (*INVALID, None)
            continue
        uid = by_email.get(text(d["email"]))
        if uid is None:
            out[seq] = (401, "Invalid email or password", None)
            continue
        p = text(d.get("password"))
        if p is None:
            out[seq] = (*INVALID, None)
            continue
        stored = users[uid][2]
        if not (stored[1] == p if isinstance(stored, tuple) else matches(stored, p)):
            out[seq] = (401, "Invalid email or password", None)
            continue
        out[seq] = (200, "Logged in successfully!", uid)
    return out


def replay(users, log):
    """Answers {seq: (status, message, user_id)} to a whole log [(seq, op, user_id, body)], one at a time."""
    out, next_id = {}, max(users, default=0) + 1
    for seq, op, uid, body in sorted(set(log), key=lambda r: r[0]):
        if op == "register":
            out |= register(users, [(seq, body)], next_id)
            if out[seq][0] == 200:
                name, email, password = users[next_id]
                users[next_id] = (name, email, ("plain", password))
                next_id += 1
        elif op == "login":
            out |= login(users, [(seq, body)])
        elif op == "update":
            out |= update(users, [(seq, uid, body)])
        elif op == "change_password":
            out |= change_password(users, [(seq, uid, body)])
        elif op == "delete":
            out |= delete(users, [(seq, uid)])
        elif op == "get":
            out[seq] = (200, None, uid) if uid in users else (*NOT_FOUND, uid)
        else:
            out[seq] = (200, "Logged out successfully!" if op == "logout" else None, None)
    return out
