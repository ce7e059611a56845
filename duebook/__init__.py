"""Accounts-receivable reports, reminders and collection analytics on PySpark."""

from duebook.settings import MailSettings, Rules, RunMode
from duebook.sources.ledger import Ledger

__all__ = ["Ledger", "MailSettings", "Rules", "RunMode"]
