"""Declared schemas of the four raw city feeds, so no read needs an inference pass."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def _schema(columns: str) -> StructType:
    """A nullable schema from 'name type, name type, ...' text (types: bigint, int, double,
    string, timestamp); built without a running session, so modules can import it."""
    fields = []
    for item in columns.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

VIOLATIONS = _schema(
    "TicketID bigint, TicketNumber string, AgencyName string, ViolName string, "
    "ViolationStreetNumber int, ViolationStreetName string, MailingStreetNumber string, "
    "MailingStreetName string, MailingCity string, MailingState string, MailingZipCode string, "
    "Country string, TicketIssuedDT timestamp, HearingDT timestamp, ViolationCode string, "
    "ViolDescription string, Disposition string, FineAmt string, AdminFee string, LateFee string, "
    "StateFee string, CleanUpCost string, JudgmentAmt string, PaymentStatus string, Void int, "
    "ViolationCategory int, ViolationAddress string, MailingAddress string"
)

PERMITS = _schema(
    "PERMIT_NO string, PERMIT_APPLIED timestamp, PERMIT_ISSUED timestamp, PERMIT_EXPIRES timestamp, "
    "SITE_ADDRESS string, PARCEL_NO string, CASE_TYPE string, LEGAL_USE string, ESTIMATED_COST string, "
    "BLD_PERMIT_TYPE string, PERMIT_DESCRIPTION string, OWNER_LAST_NAME string, "
    "CONTRACTOR_LAST_NAME string, site_location string, owner_location string"
)

CALLS = _schema(
    "ticket_id bigint, city string, issue_type string, ticket_status string, issue_description string, "
    "rating string, ticket_closed_date_time timestamp, acknowledged_at timestamp, "
    "ticket_created_date_time timestamp, ticket_last_updated_date_time timestamp, address string, "
    "lat string, lng string, location string, image string"
)

CRIMES = _schema(
    "CASEID bigint, INCINO string, CATEGORY string, OFFENSEDESCRIPTION string, "
    "STATEOFFENSEFILECLASS int, INCIDENTDATE timestamp, HOUR int, SCA int, PRECINCT int, "
    "COUNCIL string, NEIGHBORHOOD string, CENSUSTRACT double, ADDRESS string, LON double, LAT double, "
    "LOCATION string"
)

# Feed name -> (table name, declared schema).
FEEDS = {
    "violations": ("blight_violations", VIOLATIONS),
    "permits": ("demolition_permits", PERMITS),
    "calls": ("service_calls", CALLS),
    "crimes": ("crime_reports", CRIMES),
}
