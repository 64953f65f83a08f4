"""Reports on the quality, volume and timeliness of sender deliveries."""
