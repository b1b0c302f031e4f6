"""Domain constants of the ledger."""

# Account types are Cyrillic letters: U+0410 (asset) and U+041F (liability).
# A Latin "A" looks identical but is a different type and yields NULL balances.
ASSET = "А"
LIABILITY = "П"

# Numeric ISO codes of the rouble: 810 (pre-1998 code, still used in account
# numbers) and 643 (current code).  Accounts in any other currency are "foreign".
LOCAL_CURRENCY_CODES = ("810", "643")
