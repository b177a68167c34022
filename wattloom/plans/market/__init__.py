"""Plant, price and hydrology reports built from the current raw readings."""
