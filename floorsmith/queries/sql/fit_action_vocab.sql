SELECT DISTINCT action, upr FROM training
