"""Schemas of the stored tables and of job outputs."""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("password", T.StringType()),
    ]
)

PUBLIC_COLUMNS = ("id", "username", "email")

# Declared column rules of the account table: nullability and the
# maximum lengths (in characters) of the string columns.
NOT_NULL_COLUMNS = ("id", "username", "email", "password")
MAX_LENGTHS = {"username": 80, "email": 120, "password": 200}

REQUEST_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

OUTCOMES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("user_id", T.LongType()),
    ]
)

FEED_RESPONSES = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Messages of the account service, by outcome.
MSG_MALFORMED = "Malformed JSON"
MSG_INVALID = "Invalid request"
MSG_REGISTERED = "User registered successfully!"
MSG_TAKEN = "Username or email already exists"
MSG_LOGGED_IN = "Logged in successfully!"
MSG_BAD_LOGIN = "Invalid email or password"
MSG_NOT_FOUND = "User not found"
MSG_EMAIL_IN_USE = "Email already in use"
MSG_UPDATED = "User updated successfully!"
MSG_DELETED = "User deleted successfully!"
MSG_BAD_OLD_PASSWORD = "Old password is incorrect"
MSG_PASSWORD_CHANGED = "Password changed successfully!"
MSG_LOGGED_OUT = "Logged out successfully!"
