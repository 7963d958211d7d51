"""Tests for the exact output format of the member exports."""

from datetime import datetime

from meterflow.plans.members import mailing, meetings
from tests.comparison import text_of

CODES = [("A", "account_status", "Active"), ("P", "contact_code", "Primary Contact")]


def account_row(account_no, attrs=None, **contact):
    return (
        account_no,
        None,
        account_no,
        "A",
        None,
        [{"contact_code_id": "P", **contact}, None],
        attrs,
    )


def test_mailing_list_quotes_text_and_sorts_before_trimming(table, tmp_path):
    # All names and addresses are synthetic.
    attention_attrs = [
        {"attr_name": "Account Attention Line", "attr_value": text} for text in "ab"
    ]
    accounts_df = table(
        "account_master",
        account_row(1),
        account_row(
            2, attention_attrs, last_name="Able\xa0", attn='a"b', zip="001234567"
        ),
        account_row(
            3, last_name=" Zed", street_no="12", street_name="OAK", unit="B", zip="007"
        ),
    )
    meters_df = table("service_meters", (1, "M1", 3, "R"), (2, "M2", 3, "R"))
    contacts_df = mailing.get_addressees(accounts_df, table("code_lists", *CODES))
    mailing.export_mailing_list(contacts_df, meters_df, str(tmp_path / "list"))
    assert text_of(tmp_path / "list").split("\r\n") == [
        '"Accountno","Last Name","First Name","Middle Name","Attn","Address","City","State",'
        '"Zip Code","Rate Code","Attention"',
        '3,"Zed","","","","12 OAK  B","","","007","R",""',
        '3,"Zed","","","","12 OAK  B","","","007","R",""',
        '2,"Able","","","a""b","","","","00123-4567","","b"',
        '1,"","","","","","","","","",""',
        "",
    ]


def test_registration_export_omits_zero_microseconds(table, tmp_path):
    registrations_df = table(
        "member_annual_meeting",
        (6, None, 2016),
        (7, datetime(2016, 3, 13, 9, 5, 0, 500), 2016),
        (8, datetime(2016, 3, 13, 2, 30), 2016),
        (9, datetime(2016, 3, 13, 2, 30), None),
    )
    meetings.export_registrations(registrations_df, 2016, str(tmp_path / "dump"))
    expected = "8,2016-03-13T02:30:00\n7,2016-03-13T09:05:00.000500\n6,None\n"
    assert text_of(tmp_path / "dump") == expected
