"""Default instruments, economic series and dates used by jobs."""

from datetime import date

START_DATE = date(2017, 1, 1)
HOME_COUNTRY = "US"

# National economic series, in the order of their columns in feature tables.
MACRO_SERIES = (
    "INFLEXP",  # expected inflation
    "PRICEIDX",  # consumer prices
    "JOBLESS",  # unemployment rate
    "NOMOUTPUT",  # nominal output
    "REALOUTPUT",  # real output
    "POLICYRATE",  # central bank rate
    "REALRATE",  # ten-year real interest rate
    "HOME30",  # thirty-year mortgage rate
    "HOME15",  # fifteen-year mortgage rate
    "INCOME",  # per capita income
)

EXCHANGE_RATES = ("FX1=X", "FX2=X", "FX3=X")
INDICES = ("^IDX1", "^IDX2", "^IDX3", "^IDX4", "^IDX5", "^IDX6")
LARGE_STOCKS = ("TECH1", "TECH2", "TECH3", "TECH4", "TECH5", "TECH6")
COMMODITIES = ("COM1=F", "COM2=F", "COM3=F", "COM4=F", "COM5=F")

MARKET_INDEX = "^IDX1"

# Instruments whose bars are joined to every stock in the wide feature table.
PEERS = (*EXCHANGE_RATES, *INDICES, *LARGE_STOCKS)
