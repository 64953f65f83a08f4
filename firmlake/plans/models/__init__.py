"""Jobs that fit models on delivered data to impute missing values or detect anomalies."""
