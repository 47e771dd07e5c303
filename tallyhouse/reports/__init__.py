"""Summaries and analyses of customers, accounts, transactions and loans."""
