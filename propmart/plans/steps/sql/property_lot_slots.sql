SELECT id_bien, lots[1] AS lot1_numero, lots[2] AS lot2_numero, lots[3] AS lot3_numero,
       lots[4] AS lot4_numero, lots[5] AS lot5_numero
FROM (SELECT id_bien, list(lot_numero ORDER BY lot_numero) AS lots FROM rel_lot_bien GROUP BY ALL)
