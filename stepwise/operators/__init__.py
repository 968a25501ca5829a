"""DataFrame -> DataFrame operators of the behavioural analyses."""
