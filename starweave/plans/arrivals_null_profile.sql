SELECT count(*) FILTER (WHERE "cicid" IS NULL) AS "cicid",
       count(*) FILTER (WHERE "i94yr" IS NULL) AS "i94yr",
       count(*) FILTER (WHERE "i94mon" IS NULL) AS "i94mon",
       count(*) FILTER (WHERE "i94cit" IS NULL) AS "i94cit",
       count(*) FILTER (WHERE "i94res" IS NULL) AS "i94res",
       count(*) FILTER (WHERE "i94port" IS NULL) AS "i94port",
       count(*) FILTER (WHERE "arrdate" IS NULL) AS "arrdate",
       count(*) FILTER (WHERE "i94mode" IS NULL) AS "i94mode",
       count(*) FILTER (WHERE "i94addr" IS NULL) AS "i94addr",
       count(*) FILTER (WHERE "depdate" IS NULL) AS "depdate",
       count(*) FILTER (WHERE "i94bir" IS NULL) AS "i94bir",
       count(*) FILTER (WHERE "i94visa" IS NULL) AS "i94visa",
       count(*) FILTER (WHERE "count" IS NULL) AS "count",
       count(*) FILTER (WHERE "dtadfile" IS NULL) AS "dtadfile",
       count(*) FILTER (WHERE "visapost" IS NULL) AS "visapost",
       count(*) FILTER (WHERE "occup" IS NULL) AS "occup",
       count(*) FILTER (WHERE "entdepa" IS NULL) AS "entdepa",
       count(*) FILTER (WHERE "entdepd" IS NULL) AS "entdepd",
       count(*) FILTER (WHERE "entdepu" IS NULL) AS "entdepu",
       count(*) FILTER (WHERE "matflag" IS NULL) AS "matflag",
       count(*) FILTER (WHERE "biryear" IS NULL) AS "biryear",
       count(*) FILTER (WHERE "dtaddto" IS NULL) AS "dtaddto",
       count(*) FILTER (WHERE "gender" IS NULL) AS "gender",
       count(*) FILTER (WHERE "insnum" IS NULL) AS "insnum",
       count(*) FILTER (WHERE "airline" IS NULL) AS "airline",
       count(*) FILTER (WHERE "admnum" IS NULL) AS "admnum",
       count(*) FILTER (WHERE "fltno" IS NULL) AS "fltno",
       count(*) FILTER (WHERE "visatype" IS NULL) AS "visatype"
FROM arrivals
