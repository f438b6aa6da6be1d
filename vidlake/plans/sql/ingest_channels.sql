SELECT * FROM ld_channels
