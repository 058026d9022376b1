"""Models of shopper behaviour. Data stays distributed; only bounded-size parameters are collected to the driver."""
